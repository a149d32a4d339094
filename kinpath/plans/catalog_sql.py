"""DuckDB reference SQL for the category detail and page view queries."""

from kinpath.plans.common_sql import HIERARCHY, VIEWS

_DETAILED_CLOSURE = "closure LEFT JOIN category_details ON category_id = ancestor_id"

BREADCRUMBS = f"""{HIERARCHY}
SELECT id, string_agg(coalesce(nullif(display_name, ''), ancestor_id), ' > ' ORDER BY distance DESC)
           AS breadcrumb,
       origin = 'root' AS is_rooted
FROM {_DETAILED_CLOSURE} JOIN trees USING (id) GROUP BY id, origin"""

INHERITED_OWNERS = f"""{HIERARCHY},
owners AS (
    SELECT id, owner_team, ancestor_id AS source_id, distance
    FROM {_DETAILED_CLOSURE} WHERE owner_team IS NOT NULL
    QUALIFY distance = min(distance) OVER (PARTITION BY id)
)
SELECT id, owner_team, source_id, distance FROM trees LEFT JOIN owners USING (id)"""

VISIBLE_HIERARCHY = f"""{HIERARCHY},
visible AS (
    SELECT id, count(*) FILTER (is_hidden) AS skipped,
           list(ancestor_id ORDER BY distance DESC)
           FILTER (distance > 0 AND is_hidden IS NOT TRUE) AS shown
    FROM {_DETAILED_CLOSURE} GROUP BY id HAVING bool_or(distance = 0 AND is_hidden IS NOT TRUE)
)
SELECT id, shown[-1] AS visible_parent_id, coalesce(shown, []) AS visible_ancestors, skipped
FROM visible"""

VIEW_TOTALS = f"""{HIERARCHY}, {VIEWS}
SELECT ancestor_id AS id, count(view_id) FILTER (distance = 0) AS own_views,
       count(view_id) AS total_views, coalesce(sum(dwell_ms), 0)::BIGINT AS total_dwell_ms
FROM closure c LEFT JOIN views ON category_id = c.id GROUP BY ancestor_id"""

MOST_VIEWED_DESCENDANTS = f"""{HIERARCHY}, {VIEWS}
SELECT ancestor_id,
       row_number() OVER (PARTITION BY ancestor_id ORDER BY count(*) DESC, id)::INT AS rank_no,
       id, count(*) AS own_views
FROM closure JOIN views ON category_id = id WHERE distance > 0
GROUP BY ancestor_id, id QUALIFY rank_no <= 5"""

# Exact counts for validating the approximate query.
SUBTREE_VISITORS = f"""{HIERARCHY}
SELECT ancestor_id AS id, count(DISTINCT visitor_id) AS visitors
FROM closure c JOIN category_views ON category_id = c.id WHERE visitor_id IS NOT NULL
GROUP BY ancestor_id"""
