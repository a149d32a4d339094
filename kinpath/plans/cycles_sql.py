"""DuckDB reference SQL for the cycle queries."""

from kinpath.plans.common_sql import HIERARCHY, PRIORS, UPDATES

_CYCLES = f"""{HIERARCHY}, {PRIORS},
above(id, node) AS (
    SELECT id, parent_id FROM lineages WHERE lineage IS NULL
    UNION SELECT a.id, n.parent_id FROM above a JOIN nodes n ON n.id = a.node
),
members AS (
    SELECT id, min(node) AS cycle_id, count(DISTINCT node) AS cycle_length,
           arg_max(node, seq) AS closing_id
    FROM above JOIN changes ON child_id = node GROUP BY id HAVING bool_or(node = id)
)"""

CYCLE_MEMBERS = f"{_CYCLES} SELECT id, closing_id, cycle_length FROM members"

NODES_BELOW_CYCLES = f"""{_CYCLES},
below(id, entry_id, distance, cycle_id) AS (
    SELECT id, id, 0::BIGINT, cycle_id FROM members
    UNION ALL
    SELECT n.id, entry_id, distance + 1, cycle_id FROM below b JOIN nodes n ON n.parent_id = b.id
    WHERE n.id NOT IN (SELECT id FROM members)
)
SELECT * FROM below WHERE distance > 0"""

REPAIRED_LINEAGES = f"""{_CYCLES},
freed(id, was_cut, lineage) AS (
    SELECT id, true, []::VARCHAR[] FROM members WHERE id = closing_id
    UNION ALL
    SELECT n.id, false, list_append(f.lineage, f.id) FROM freed f JOIN nodes n ON n.parent_id = f.id
    WHERE n.id NOT IN (SELECT closing_id FROM members)
)
SELECT * FROM freed"""

CYCLE_EPISODES = f"""WITH RECURSIVE {UPDATES},
stays AS (
    SELECT child_id, parent_id, seq, lead(seq) OVER (PARTITION BY child_id ORDER BY seq) AS until
    FROM (FROM updates QUALIFY
          parent_id IS DISTINCT FROM lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq))
),
walk(start_seq, closing_id, passed, node, end_seq) AS (
    SELECT seq, child_id, [child_id], parent_id, until FROM stays WHERE parent_id != child_id
    UNION ALL
    SELECT start_seq, closing_id, list_append(passed, node), parent_id, least(end_seq, until)
    FROM walk JOIN stays ON child_id = node AND seq <= start_seq
    WHERE (until IS NULL OR start_seq < until) AND NOT list_contains(passed, node)
)
SELECT start_seq, closing_id, len(passed) AS cycle_length, end_seq
FROM walk WHERE node = closing_id"""
