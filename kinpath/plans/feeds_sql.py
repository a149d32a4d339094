"""DuckDB SQL equivalents of the child feed and lineage feed queries."""

from kinpath.plans.common_sql import DUMP_LINE, MEMBERSHIPS, PUBLISHED

_PLACED = f"""{PUBLISHED},
placed AS (
    SELECT id, lineage, lineage[-1] AS parent_id FROM published
    WHERE len(lineage) > 0 AND lineage != ['__undef__']
)"""

CHILD_SETS = f"""WITH {MEMBERSHIPS}
SELECT parent_id, child_id, child_count FROM set_sizes LEFT JOIN members USING (parent_id)"""

CHILD_COUNT_HISTORY = """
WITH altering AS (
    SELECT record_offset, parent_id, if(is_add, 1, -1) AS delta
    FROM (SELECT DISTINCT * FROM child_feed)
    WINDOW earlier AS (PARTITION BY parent_id, child_id ORDER BY record_offset)
    QUALIFY is_add != lag(is_add, 1, false) OVER earlier
)
SELECT *, (sum(delta) OVER (PARTITION BY parent_id ORDER BY record_offset))::BIGINT AS child_count
FROM altering"""

CHILDREN_WITH_LINEAGE = f"""WITH {MEMBERSHIPS}, {PUBLISHED}
SELECT id, child_id, lineage
FROM set_sizes LEFT JOIN members USING (parent_id) JOIN published ON id = parent_id"""

GUARDED_PARENTS = f"""WITH {MEMBERSHIPS}, {PUBLISHED}
SELECT id, lineage, child_count, list_contains(lineage, id) AS blocked
FROM set_sizes JOIN published ON id = parent_id"""

OFFERED_LINEAGES = f"""WITH {MEMBERSHIPS}, {PUBLISHED}
SELECT child_id AS id, parent_id, list_append(p.lineage, p.id) AS lineage,
       list_append(p.lineage, p.id) IS DISTINCT FROM c.lineage AS is_change
FROM members JOIN published p ON p.id = parent_id LEFT JOIN published c ON c.id = child_id
WHERE NOT list_contains(p.lineage, p.id)"""

LATEST_DUMP = f"WITH {PUBLISHED} SELECT *, {DUMP_LINE} AS line FROM published"

FULL_DUMP = f"SELECT DISTINCT record_offset, id, {DUMP_LINE} AS line FROM lineage_feed"

FEED_CHANGES = """
WITH marked AS (
    SELECT record_offset, id, lineage, lag(lineage) OVER earlier AS old_lineage,
           row_number() OVER earlier AS place, count(*) OVER (PARTITION BY id) AS total
    FROM (SELECT DISTINCT * FROM lineage_feed)
    WINDOW earlier AS (PARTITION BY id ORDER BY record_offset)
)
SELECT record_offset, id, old_lineage, lineage,
       coalesce(lead(place) OVER (PARTITION BY id ORDER BY place), total + 1) - place - 1
       AS repeat_count
FROM marked WHERE lineage IS DISTINCT FROM old_lineage"""

LINEAGE_FINDINGS = f"""WITH {_PLACED},
checked AS (
    SELECT c.*, CASE WHEN p.id IS NOT NULL THEN list_append(p.lineage, p.id) END AS expected
    FROM placed c LEFT JOIN published p ON p.id = c.parent_id
)
SELECT id, parent_id,
       CASE WHEN list_contains(lineage, id) THEN 'own_ancestor'
            WHEN expected IS NULL THEN 'parent_unpublished'
            WHEN lineage != expected THEN 'stale' END AS finding,
       lineage, expected
FROM checked WHERE finding IS NOT NULL"""

LINEAGE_CORRECTIONS = f"""WITH RECURSIVE {_PLACED},
correct(id, lineage) AS (
    (SELECT id, lineage FROM published WHERE id NOT IN (SELECT id FROM placed)
     UNION SELECT parent_id, ['__undef__'] FROM placed
           WHERE parent_id NOT IN (SELECT id FROM published))
    UNION ALL
    SELECT p.id, list_append(c.lineage, c.id) FROM correct c JOIN placed p ON p.parent_id = c.id
)
SELECT id, p.lineage AS old_lineage, c.lineage FROM published p FULL JOIN correct c USING (id)
WHERE p.lineage IS DISTINCT FROM c.lineage"""

LAG_PERIODS = """
WITH records AS (
    SELECT DISTINCT *, if(lineage != ['__undef__'], lineage[-1], NULL) AS parent_id
    FROM lineage_feed
),
moments AS (
    SELECT id, record_offset AS moment, epoch_us(published_at) AS micros FROM records
    UNION
    SELECT c.id, p.record_offset, epoch_us(p.published_at)
    FROM (SELECT DISTINCT id, parent_id FROM records) c JOIN records p ON p.id = c.parent_id
),
judged AS (
    SELECT m.*, c.parent_id, p.id NOT NULL AND c.lineage != list_append(p.lineage, p.id) AS lags
    FROM moments m
    ASOF JOIN records c ON c.id = m.id AND c.record_offset <= moment
    ASOF LEFT JOIN records p ON p.id = c.parent_id AND p.record_offset <= moment
),
turns AS (FROM judged QUALIFY lags != lag(lags, 1, false) OVER (PARTITION BY id ORDER BY moment)),
periods AS (
    SELECT *, lead(moment) OVER later AS end_offset, lead(micros) OVER later - micros AS lasted
    FROM turns WINDOW later AS (PARTITION BY id ORDER BY moment)
)
SELECT id, moment AS start_offset, parent_id, end_offset,
       if(lasted < 0, 0, lasted // 1000) AS lag_ms
FROM periods WHERE lags"""

MEMBERSHIP_FINDINGS = f"""WITH {MEMBERSHIPS}, {PUBLISHED},
checked AS (
    SELECT child_id,
           coalesce(list(parent_id ORDER BY parent_id) FILTER (is_member), []) AS set_parents,
           any_value(if(len(lineage) = 0, '__root__', lineage[-1])) AS lineage_parent
    FROM memberships LEFT JOIN published ON id = child_id GROUP BY child_id
)
SELECT child_id,
       CASE WHEN len(set_parents) > 1 THEN 'several_sets' WHEN len(set_parents) = 0 THEN 'no_set'
            WHEN lineage_parent IS NULL THEN 'unpublished'
            WHEN set_parents[1] != lineage_parent THEN 'mismatch' END AS finding,
       set_parents, lineage_parent
FROM checked WHERE finding IS NOT NULL"""
