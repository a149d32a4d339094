"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from kinpath.plans.common_sql import (
    DUMP_LINE,
    HIERARCHY,
    MEMBERSHIPS,
    PAIRS,
    PUBLISHED,
    RECORDS,
    STATUS,
    UPDATES,
    VIEWS,
    hierarchy,
    utc_date,
)
from kinpath.plans.history_sql import LINEAGES_BY_DELIVERY

RECORD_LINEAGES = f"""WITH RECURSIVE {RECORDS}, {hierarchy()}
SELECT id, lineage, {STATUS} AS status FROM lineages"""

RECORD_EDGES = f"""WITH {RECORDS}
SELECT child_id, arg_max(parent_id, seq) AS parent_id, max(seq) AS record_offset
FROM updates GROUP BY child_id"""

PAIR_DUMP = f"""WITH RECURSIVE {PAIRS}, {hierarchy("pair_updates")}
SELECT id, {DUMP_LINE} AS line FROM lineages"""

LINEAGE_LOG = f"SELECT batch_no, id, lineage, status FROM ({LINEAGES_BY_DELIVERY})"

IN_ORDER_PARENT_CHANGES = f"""WITH {UPDATES},
taken AS (
    FROM updates WHERE child_id != parent_id
    QUALIFY seq = max(seq) OVER (PARTITION BY child_id ORDER BY batch_no, seq)
)
SELECT seq, child_id, lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq) AS old_parent_id,
       parent_id AS new_parent_id
FROM taken QUALIFY old_parent_id IS DISTINCT FROM parent_id"""

RETAINED_RECORDS = f"""WITH {UPDATES},
changes AS (SELECT c.*, batch_no FROM ({IN_ORDER_PARENT_CHANGES}) c JOIN updates USING (seq)),
transitions AS (
    FROM (SELECT unnest([old_parent_id, new_parent_id]) AS id, batch_no, seq FROM changes)
    WHERE id IS NOT NULL
),
logged AS (
    SELECT 'source' AS topic, child_id AS id, batch_no, seq, NULL::VARCHAR[] AS lineage FROM updates
    UNION ALL SELECT 'child-parent-transition', child_id, batch_no, seq, NULL FROM changes
    UNION ALL SELECT 'parent-child-transition', id, batch_no, seq, NULL FROM transitions
    UNION ALL SELECT DISTINCT 'children', id, batch_no, NULL, NULL FROM transitions
    UNION ALL SELECT 'destination', id, batch_no, NULL, lineage FROM ({LINEAGES_BY_DELIVERY})
),
whole AS (SELECT DISTINCT batch_no FROM edge_log ORDER BY batch_no DESC LIMIT 2)
FROM logged WHERE batch_no IN (FROM whole)
UNION ALL
FROM logged WHERE batch_no NOT IN (FROM whole) AND topic != 'parent-child-transition'
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY seq DESC, batch_no DESC) = 1"""

MISSING_PARENT_ALERTS = f"""WITH {UPDATES},
named AS (SELECT parent_id AS id, min(batch_no) AS opened_batch_no FROM updates GROUP BY ALL),
placed AS (SELECT child_id AS id, min(batch_no) AS resolved_batch_no FROM updates GROUP BY ALL)
SELECT * FROM named LEFT JOIN placed USING (id)
WHERE id != '__root__' AND (resolved_batch_no IS NULL OR resolved_batch_no > opened_batch_no)"""

CYCLE_ALERTS = f"""WITH RECURSIVE {UPDATES},
deliveries AS (
    SELECT batch_no AS delivery, lead(batch_no) OVER (ORDER BY batch_no) AS next_delivery
    FROM updates GROUP BY batch_no
),
edges AS (
    SELECT delivery, child_id, arg_max(parent_id, seq) AS parent_id
    FROM deliveries JOIN updates ON batch_no <= delivery GROUP BY ALL
),
above(delivery, id, node) AS (
    SELECT * FROM edges WHERE child_id != parent_id
    UNION SELECT a.delivery, id, parent_id
          FROM above a JOIN edges e ON e.delivery = a.delivery AND child_id = node
),
is_on AS (SELECT delivery AS batch_no, id FROM above WHERE id = node),
was_on AS (
    SELECT next_delivery AS batch_no, id FROM is_on JOIN deliveries ON delivery = is_on.batch_no
    WHERE next_delivery IS NOT NULL
)
SELECT *, 'entered' AS alert FROM (FROM is_on EXCEPT FROM was_on)
UNION ALL SELECT *, 'left' FROM (FROM was_on EXCEPT FROM is_on)"""

CYCLE_WARNINGS = f"""WITH RECURSIVE {RECORDS},
taken AS (
    SELECT updates.*, coalesce(batch_no, 0) AS came_in
    FROM updates LEFT JOIN source_arrivals ON record_offset = seq
    QUALIFY seq = max(seq) OVER (PARTITION BY child_id ORDER BY came_in, seq)
),
changes AS (
    FROM taken
    QUALIFY parent_id IS DISTINCT FROM lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq)
),
edges AS (
    SELECT batch_no, child_id, arg_max(parent_id, seq) AS parent_id
    FROM (SELECT DISTINCT came_in AS batch_no FROM taken) JOIN taken ON came_in <= batch_no
    GROUP BY ALL
),
ways(batch_no, id, path, above) AS (
    SELECT batch_no, child_id, [child_id], parent_id FROM edges
    UNION ALL
    SELECT w.batch_no, id, list_prepend(above, path), parent_id
    FROM ways w JOIN edges e ON e.batch_no = w.batch_no AND child_id = above
    WHERE NOT list_contains(path, above)
),
closed AS (
    SELECT batch_no, id AS closing_id, seq AS closing_offset, [id] || path[:-2] AS members
    FROM ways JOIN changes ON came_in = batch_no AND child_id = id
    WHERE above = id AND len(path) > 1
    QUALIFY seq = max(seq) OVER (PARTITION BY batch_no, list_min(path))
)
SELECT closed.*, count(*) AS affected_count
FROM closed JOIN ways ON ways.batch_no = closed.batch_no AND path[1] = closing_id GROUP BY ALL"""

DECODED_TOPICS = f"""WITH RECURSIVE {RECORDS},
known AS (
    SELECT record_offset AS seq, child_id, parent_id FROM records
    WHERE reason IS NULL AND parent_id IS NOT NULL
),
changes AS (
    SELECT *, lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq) AS old_parent_id
    FROM known WHERE child_id != parent_id QUALIFY old_parent_id IS DISTINCT FROM parent_id
),
transitions AS (
    SELECT parent_id AS id, seq, child_id, true AS is_add FROM changes
    UNION ALL SELECT old_parent_id, seq, child_id, false FROM changes WHERE old_parent_id NOT NULL
),
members AS (
    SELECT id, child_id FROM transitions GROUP BY id, child_id HAVING arg_max(is_add, seq)
), {hierarchy("known")}
SELECT 'parent-child-transition' AS topic, * FROM transitions
UNION ALL BY NAME
SELECT 'child-parent-transition' AS topic, child_id AS id, old_parent_id, parent_id AS new_parent_id
FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY child_id)
UNION ALL BY NAME
SELECT 'children' AS topic, *
FROM (SELECT DISTINCT id FROM transitions) LEFT JOIN members USING (id)
UNION ALL BY NAME
SELECT 'destination' AS topic, id, lineage FROM lineages"""

DELIVERED_VERSIONS = f"""
SELECT DISTINCT record_offset, id, lineage, {DUMP_LINE} AS line FROM lineage_feed"""

SET_LINEAGE_MATCHES = f"""WITH {MEMBERSHIPS}, {PUBLISHED}
SELECT id, lineage, record_offset AS lineage_offset, child_count
FROM set_sizes JOIN published ON id = parent_id"""

ANCESTOR_INDEX = f"""WITH {PUBLISHED}
FROM (SELECT id, len(lineage) + 1 - generate_subscripts(lineage, 1) AS distance,
             unnest(lineage) AS ancestor_id
      FROM published)
WHERE ancestor_id != '__undef__'"""

DAILY_VIEW_TOTALS = f"""{HIERARCHY}, {VIEWS}
SELECT ancestor_id AS id, {utc_date("viewed_at")} AS view_day, count(*) AS total_views
FROM closure c JOIN views ON category_id = c.id GROUP BY ALL"""
