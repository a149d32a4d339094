"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement the rules step by step and are not optimized for performance.
"""

UPDATES = """
updates AS (
    SELECT DISTINCT seq, child_id, coalesce(parent_id, '__root__') AS parent_id, sent_at, batch_no
    FROM edge_log
    WHERE child_id NOT IN ('__root__', '__undef__') AND parent_id IS DISTINCT FROM '__undef__'
)"""

PRIORS = """
priors AS (
    SELECT *, lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq) AS old_parent_id
    FROM updates WHERE child_id != parent_id
),
changes AS (SELECT * FROM priors WHERE old_parent_id IS DISTINCT FROM parent_id)"""

RECORDS = """
records AS (
    SELECT *, CASE
        WHEN record_key IS NULL THEN 'null_child'
        WHEN child_id IS NULL OR (parent_id IS NULL AND record_value IS NOT NULL) THEN 'bad_utf8'
        WHEN child_id IN ('__root__', '__undef__') THEN 'reserved_child'
        WHEN parent_id = '__undef__' THEN 'reserved_parent' END AS reason
    FROM (SELECT *, try(decode(record_key)) AS child_id, try(decode(record_value)) AS parent_id
          FROM source_records)
),
updates AS (
    SELECT record_offset AS seq, child_id, coalesce(parent_id, '__root__') AS parent_id
    FROM records WHERE reason IS NULL
)"""

PAIRS = r"""
tokenized AS (
    SELECT line_no, regexp_split_to_array(trimmed, '[\x09-\x0d ]') AS tokens
    FROM (SELECT *, regexp_replace(line, '[\x09-\x0d ]+$', '') AS trimmed FROM pair_lines)
),
pairs AS (
    SELECT line_no, pair_no::INT AS pair_no,
           tokens[2 * pair_no - 1] AS child_id, tokens[2 * pair_no] AS parent_id
    FROM (SELECT *, unnest(range(1, len(tokens) // 2 + 1)) AS pair_no
          FROM tokenized WHERE len(tokens) % 2 = 0)
),
pair_updates AS (
    SELECT row_number() OVER (ORDER BY line_no, pair_no) AS seq, child_id, parent_id FROM pairs
    WHERE child_id NOT IN ('__root__', '__undef__') AND parent_id != '__undef__'
)"""

MEMBERSHIPS = """
memberships AS (
    SELECT parent_id, child_id, arg_max(is_add, record_offset) AS is_member
    FROM child_feed GROUP BY ALL
),
members AS (SELECT parent_id, child_id FROM memberships WHERE is_member),
set_sizes AS (
    SELECT parent_id, count(*) FILTER (is_member) AS child_count FROM memberships GROUP BY ALL
)"""

PUBLISHED = """
published AS (
    SELECT id, max(record_offset) AS record_offset, arg_max(lineage, record_offset) AS lineage
    FROM lineage_feed GROUP BY id
)"""

VIEWS = "views AS (SELECT DISTINCT * FROM category_views)"

STATUS = """CASE WHEN lineage IS NULL THEN 'cycle' WHEN lineage[1] = '__undef__' THEN 'undefined'
            ELSE 'rooted' END"""

DUMP_LINE = """CASE WHEN lineage IS NOT NULL THEN
    'ID ' || id || ' has parents [' || coalesce(array_to_string(lineage, ', '), '') || ']' END"""


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hierarchy(updates: str = "updates", prefix: str = "") -> str:
    """Build the ``nodes``, ``trees`` and ``lineages`` CTEs for ``updates``, named with ``prefix``.

    ``trees`` holds the ``path`` from a top-level node to each reachable node, including both ends.
    """
    return f"""
{prefix}nodes AS (
    SELECT id, arg_max(parent_id, seq) AS parent_id
    FROM (SELECT child_id AS id, parent_id, seq FROM {updates}
          UNION ALL SELECT parent_id, NULL, NULL FROM {updates})
    WHERE id != '__root__' GROUP BY id
),
{prefix}trees(id, path, origin) AS (
    SELECT id, [id], CASE parent_id WHEN '__root__' THEN 'root' WHEN id THEN 'self_parent'
                     ELSE 'missing_parent' END
    FROM {prefix}nodes WHERE parent_id IS NULL OR parent_id IN ('__root__', id)
    UNION ALL
    SELECT n.id, list_append(t.path, n.id), t.origin
    FROM {prefix}trees t JOIN {prefix}nodes n ON n.parent_id = t.id AND n.id != t.id
),
{prefix}lineages AS (
    SELECT id, parent_id,
           CASE WHEN origin = 'root' THEN path[:-2]
                WHEN origin IS NOT NULL THEN list_prepend('__undef__', path[:-2]) END AS lineage
    FROM {prefix}nodes LEFT JOIN {prefix}trees USING (id)
)"""


def difference(old_updates: str, new_updates: str) -> str:
    """Build ``old_`` and ``new_`` hierarchy CTEs and a ``difference`` CTE of changed lineages."""
    return f"""{hierarchy(old_updates, "old_")}, {hierarchy(new_updates, "new_")},
difference AS (
    SELECT n.id, o.id IS NULL AS is_new, n.parent_id IS DISTINCT FROM o.parent_id AS has_moved,
           o.lineage AS old_lineage, n.lineage AS new_lineage
    FROM new_lineages n LEFT JOIN old_lineages o ON o.id = n.id
    WHERE o.id IS NULL OR n.lineage IS DISTINCT FROM o.lineage
)"""


EARLIER_DELIVERIES = (
    "(FROM updates WHERE batch_no < (SELECT max(batch_no) FROM edge_log))"
)

HIERARCHY = f"""WITH RECURSIVE {UPDATES}, {hierarchy()},
closure AS (
    SELECT unnest(path) AS ancestor_id, id, len(path) - generate_subscripts(path, 1) AS distance
    FROM trees
)"""
