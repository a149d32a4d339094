"""DuckDB SQL equivalents of the history queries, using their default timestamps."""

from kinpath.plans.common_sql import (
    EARLIER_DELIVERIES,
    STATUS,
    UPDATES,
    VIEWS,
    difference,
    hierarchy,
)


def _sent_before_sql(cutoff_date: str) -> str:
    return f"(FROM updates WHERE sent_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"


def _lineages_at_sql(time_expr: str) -> str:
    """Build CTEs that resolve ``questions(id, moment)`` into ``answers(id, moment, lineage)``.

    Each input row must refer to an existing node. Its ancestors are traversed independently,
    using the parent edges valid at its ``moment``.
    """
    return f"""
parents AS (
    SELECT *, lead(since::BIGINT, 1, 9223372036854775807) OVER later AS until
    FROM (SELECT DISTINCT child_id, {time_expr} AS since,
                 arg_max(parent_id, seq) OVER (PARTITION BY child_id ORDER BY {time_expr}) AS parent_id
          FROM updates)
    WINDOW later AS (PARTITION BY child_id ORDER BY since)
),
walk(id, moment, node, lineage) AS (
    SELECT id, moment, id, []::VARCHAR[] FROM questions
    UNION ALL
    SELECT id, moment,
           CASE WHEN parent_id NOT IN ('__root__', node) AND NOT list_contains(lineage, parent_id)
                THEN parent_id END,
           CASE WHEN parent_id = '__root__' THEN lineage
                WHEN parent_id IS NULL OR parent_id = node THEN list_prepend('__undef__', lineage)
                WHEN NOT list_contains(lineage, parent_id) THEN list_prepend(parent_id, lineage) END
    FROM walk LEFT JOIN parents ON child_id = node AND since <= moment AND moment < until
    WHERE node IS NOT NULL
),
answers AS (SELECT id, moment, lineage FROM walk WHERE node IS NULL),
versions AS (
    FROM answers WINDOW earlier AS (PARTITION BY id ORDER BY moment)
    QUALIFY row_number() OVER earlier = 1 OR lineage IS DISTINCT FROM lag(lineage) OVER earlier
)"""


def _first_seen_sql(time_expr: str) -> str:
    return f"""
births AS (
    SELECT id, min({time_expr}) AS born FROM (SELECT *, unnest([child_id, parent_id]) AS id FROM updates)
    WHERE id != '__root__' GROUP BY id
)"""


LINEAGES_AS_OF = f"""WITH RECURSIVE {UPDATES}, {hierarchy(_sent_before_sql("2025-03-16"))}
SELECT id, lineage, {STATUS} AS status FROM lineages"""

LINEAGE_DIFFERENCES = f"""WITH RECURSIVE {UPDATES},
{difference(_sent_before_sql("2025-03-11"), _sent_before_sql("2025-03-21"))}
SELECT id, CASE WHEN is_new THEN 'new' WHEN has_moved THEN 'moved' ELSE 'inherited' END AS cause,
       old_lineage, new_lineage
FROM difference"""

LINEAGES_BY_DELIVERY = f"""WITH RECURSIVE {UPDATES}, {_first_seen_sql("batch_no")},
questions AS (
    SELECT id, batch_no AS moment
    FROM births JOIN (SELECT DISTINCT batch_no FROM updates) ON batch_no >= born
), {_lineages_at_sql("batch_no")}
SELECT id, moment AS batch_no, lead(moment) OVER (PARTITION BY id ORDER BY moment) AS next_batch_no,
       lineage, {STATUS} AS status
FROM versions"""

# A lineage can only change on an update to the node or an ancestor reachable via historical edges.
LINEAGE_VERSIONS = f"""WITH RECURSIVE {UPDATES}, {_first_seen_sql("seq")},
moves AS (
    FROM updates
    QUALIFY parent_id IS DISTINCT FROM lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq)
),
ever_above(id, above) AS (
    SELECT id, id FROM births
    UNION SELECT id, parent_id FROM ever_above JOIN moves ON child_id = above
),
questions AS (
    SELECT id, born AS moment FROM births
    UNION SELECT id, seq FROM births JOIN ever_above USING (id)
          JOIN moves ON child_id = above AND seq > born
), {_lineages_at_sql("seq")}
SELECT id, seq, child_id AS cause_id, lineage FROM versions JOIN updates ON seq = moment"""

REPUBLISH_COSTS = f"""
SELECT cause_id AS child_id, count(DISTINCT seq) AS update_count, count(*) AS version_count,
       max(burst) AS largest_burst
FROM (SELECT *, count(*) OVER (PARTITION BY seq) AS burst FROM ({LINEAGE_VERSIONS}))
GROUP BY cause_id"""

SUBTREE_GAINS_AND_LOSSES = f"""WITH RECURSIVE {UPDATES},
{difference(EARLIER_DELIVERIES, "updates")},
was_below AS (SELECT unnest(path[:-2]) AS above, id AS below, true AS was FROM old_trees),
is_below AS (SELECT unnest(path[:-2]) AS above, id AS below, true AS still FROM new_trees)
SELECT above AS id, count(still) AS gained, count(was) AS lost
FROM was_below FULL JOIN is_below USING (above, below)
WHERE was IS NULL OR still IS NULL GROUP BY ALL"""

VIEWS_WITH_PAST_LINEAGE = f"""WITH RECURSIVE {UPDATES}, {VIEWS}, {_first_seen_sql("epoch_us(sent_at)")},
questions AS (
    SELECT DISTINCT id, epoch_us(viewed_at) AS moment
    FROM views JOIN births ON id = category_id AND born <= epoch_us(viewed_at)
), {_lineages_at_sql("epoch_us(sent_at)")}
SELECT view_id, category_id, lineage, if(id IS NULL, 'unknown', {STATUS}) AS status
FROM views LEFT JOIN answers ON id = category_id AND moment = epoch_us(viewed_at)"""
