"""DuckDB SQL equivalents of the hierarchy structure queries."""

from kinpath.plans.common_sql import HIERARCHY

_SUBTREE_COUNTS = f"""{HIERARCHY},
families AS (
    SELECT ancestor_id AS id, count(*) FILTER (distance = 1) AS children, count(*) AS subtree
    FROM closure GROUP BY ancestor_id
)"""

ANCESTOR_CLOSURE = (
    f"{HIERARCHY} SELECT ancestor_id, id AS descendant_id, distance FROM closure"
)

LEVEL_COLUMNS = f"""{_SUBTREE_COUNTS}
SELECT id, path[1] AS level_1, path[2] AS level_2, path[3] AS level_3, path[4] AS level_4,
       path[5] AS level_5, path[6:] AS deeper, origin = 'root' AS is_rooted, children = 0 AS is_leaf
FROM trees JOIN families USING (id)"""

SUBTREE_SIZES = f"""{_SUBTREE_COUNTS}
SELECT t.id, any_value(len(path)) - 1 AS depth, count(*) FILTER (distance = 1) AS child_count,
       count(*) - 1 AS descendant_count, count(*) FILTER (children = 0) AS leaf_count,
       max(distance) AS height
FROM closure c JOIN families f ON f.id = c.id JOIN trees t ON t.id = ancestor_id GROUP BY t.id"""

TREE_PROFILES = f"""{_SUBTREE_COUNTS},
layered AS (
    SELECT path[1] AS top_id, origin, len(path) - 1 AS depth, children,
           count(*) OVER (PARTITION BY path[1], len(path)) AS width
    FROM trees JOIN families USING (id)
)
SELECT top_id, origin, count(*) AS node_count, count(*) FILTER (children = 0) AS leaf_count,
       max(depth) AS max_depth, first(depth ORDER BY width DESC, depth) AS widest_depth,
       max(children) AS max_children
FROM layered GROUP BY ALL"""

# Sorting by path gives a preorder traversal. When a node is entered, all preceding nodes except
# its ancestors have already been exited.
NESTED_SETS = f"""{_SUBTREE_COUNTS},
entered AS (
    SELECT id, path[1] AS top_id,
           2 * row_number() OVER (PARTITION BY path[1] ORDER BY path) - len(path) AS left_no
    FROM trees
)
SELECT id, top_id, left_no, left_no + 2 * subtree - 1 AS right_no
FROM entered JOIN families USING (id)"""
