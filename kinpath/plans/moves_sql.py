"""DuckDB SQL equivalents of the move request queries."""

from kinpath.plans.common_sql import HIERARCHY, UPDATES, difference

_REQUESTS = """
requests AS (
    SELECT request_id, child_id, coalesce(parent_id, '__root__') AS parent_id,
           coalesce(child_id NOT IN ('__root__', '__undef__'), false)
           AND parent_id IS DISTINCT FROM '__undef__' AS is_valid
    FROM move_requests
)"""

MOVE_VERDICTS = f"""{HIERARCHY}, {_REQUESTS},
way_up(request_id, node) AS (
    SELECT request_id, parent_id FROM requests
    UNION SELECT request_id, parent_id FROM way_up JOIN nodes ON id = node
)
SELECT request_id, CASE
    WHEN NOT is_valid THEN 'invalid'
    WHEN r.parent_id = child_id THEN 'self_parent'
    WHEN r.parent_id = n.parent_id THEN 'no_change'
    WHEN bool_or(node = child_id) THEN 'cycle'
    WHEN bool_or(node = '__root__') THEN 'ok'
    ELSE 'unrooted' END AS verdict
FROM requests r JOIN way_up USING (request_id) LEFT JOIN nodes n ON n.id = child_id
GROUP BY request_id, is_valid, child_id, r.parent_id, n.parent_id"""

PLANNED_CHANGES = f"""WITH RECURSIVE {UPDATES}, {_REQUESTS},
planned AS (
    SELECT [0, seq] AS seq, child_id, parent_id FROM updates
    UNION ALL SELECT [1, request_id], child_id, parent_id FROM requests WHERE is_valid
), {difference("updates", "planned")}
SELECT id, is_new, old_lineage, new_lineage FROM difference"""

COMMON_ANCESTORS = f"""{HIERARCHY},
lowest AS (
    SELECT request_id, arg_min(c.ancestor_id, c.distance) AS common_id,
           min(c.distance) AS child_steps, min(p.distance) AS parent_steps
    FROM move_requests JOIN closure c ON c.id = child_id
    JOIN closure p ON p.id = parent_id AND p.ancestor_id = c.ancestor_id
    GROUP BY request_id
)
SELECT request_id, common_id, child_steps, parent_steps
FROM move_requests LEFT JOIN lowest USING (request_id)"""

REQUESTED_SUBTREES = f"""{HIERARCHY}
SELECT ancestor_id AS start_id, id, path[len(path) - distance:] AS path
FROM closure JOIN trees USING (id) WHERE ancestor_id IN (SELECT child_id FROM move_requests)"""
