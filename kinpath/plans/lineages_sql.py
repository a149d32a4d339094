"""DuckDB SQL equivalents of the current lineage queries."""

from kinpath.plans.common_sql import (
    EARLIER_DELIVERIES,
    HIERARCHY,
    PRIORS,
    STATUS,
    UPDATES,
    difference,
    hierarchy,
)

LINEAGES = f"{HIERARCHY} SELECT id, lineage, {STATUS} AS status FROM lineages"

NEWEST_DELIVERY_CHANGES = f"""WITH RECURSIVE {UPDATES}, {difference(EARLIER_DELIVERIES, "updates")}
SELECT id, is_new, old_lineage, new_lineage AS lineage FROM difference"""

LINEAGES_WITHOUT_NULL_PARENTS = f"""WITH RECURSIVE
updates AS (
    FROM edge_log WHERE child_id NOT IN ('__root__', '__undef__') AND parent_id != '__undef__'
), {hierarchy()}
SELECT id, lineage, {STATUS} AS status FROM lineages"""

SEEDS = f"""{HIERARCHY}
SELECT id, origin, lineage FROM trees JOIN lineages USING (id) WHERE len(path) = 1"""

ROOT_LINEAGES = (
    f"{HIERARCHY} SELECT id, lineage FROM lineages WHERE parent_id = '__root__'"
)

SELF_PARENT_LINEAGES = (
    f"{HIERARCHY} SELECT id, lineage FROM lineages WHERE parent_id = id"
)

RELATIONS_BY_NODE = f"""{HIERARCHY}, {PRIORS},
last_changes AS (FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY child_id))
SELECT id, l.parent_id,
       (SELECT old_parent_id FROM last_changes WHERE child_id = id) AS old_parent_id,
       (SELECT count(*) FROM changes c WHERE c.parent_id = id)
       + (SELECT count(*) FROM changes c WHERE c.old_parent_id = id) AS transition_count,
       (SELECT count(*) FROM last_changes c WHERE c.parent_id = id) AS child_count,
       lineage
FROM lineages l"""

GEO_ORDER_PATHS = f"""WITH RECURSIVE
updates(seq, child_id, parent_id) AS (
    SELECT 0, 'r' || r_regionkey, '__root__' FROM region
    UNION ALL SELECT 0, 'n' || n_nationkey, coalesce('r' || n_regionkey, '__root__') FROM nation
    UNION ALL SELECT 0, 'c' || c_custkey, coalesce('n' || c_nationkey, '__root__') FROM customer
    UNION ALL SELECT 0, 'o' || o_orderkey, coalesce('c' || o_custkey, '__root__') FROM orders
), {hierarchy()}
SELECT id, coalesce(array_to_string(lineage, '/'), '') AS path, len(lineage) AS depth,
       {STATUS} AS status
FROM lineages"""
