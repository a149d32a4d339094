"""DuckDB reference SQL for the update log queries."""

from kinpath.plans.common_sql import PRIORS, UPDATES, utc_date

CLEAN_UPDATES = f"WITH {UPDATES} SELECT seq, child_id, parent_id FROM updates"

UPDATE_BRANCHES = f"""WITH {UPDATES}
SELECT seq, child_id, parent_id, if(child_id = parent_id, 'self', 'other') AS branch FROM updates"""

CURRENT_EDGES = f"""WITH {UPDATES}
SELECT child_id, arg_max(parent_id, seq) AS parent_id, max(seq) AS seq FROM updates GROUP BY ALL"""

PRIOR_PARENTS = f"""WITH {UPDATES}, {PRIORS}
SELECT seq, child_id, old_parent_id, parent_id AS new_parent_id FROM priors"""

PARENT_CHANGES = f"""WITH {UPDATES}, {PRIORS}
SELECT seq, child_id, old_parent_id, parent_id AS new_parent_id FROM changes"""

CHILD_TRANSITIONS = f"""WITH {UPDATES}, {PRIORS}
SELECT seq, parent_id, child_id, true AS is_add FROM changes
UNION ALL SELECT seq, old_parent_id, child_id, false FROM changes WHERE old_parent_id IS NOT NULL"""

PARENT_INTERVALS = f"""WITH {UPDATES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY seq)
              - row_number() OVER (PARTITION BY child_id, parent_id ORDER BY seq) AS run
    FROM updates
),
stays AS (
    SELECT child_id, parent_id, min(seq) AS from_seq, arg_min(sent_at, seq) AS valid_from,
           count(*) AS update_count
    FROM numbered GROUP BY child_id, parent_id, run
)
SELECT child_id, parent_id, from_seq, lead(from_seq) OVER later AS to_seq,
       valid_from, lead(valid_from) OVER later AS valid_to, update_count
FROM stays WINDOW later AS (PARTITION BY child_id ORDER BY from_seq)"""

MISSING_PARENTS = f"""WITH {UPDATES}
SELECT parent_id AS id, ['__undef__'] AS lineage, min(seq) AS first_seq,
       count(*) FILTER (is_current) AS child_count
FROM (SELECT *, seq = max(seq) OVER (PARTITION BY child_id) AS is_current FROM updates)
WHERE parent_id != '__root__' AND parent_id NOT IN (SELECT child_id FROM updates)
GROUP BY parent_id"""

LATE_PARENT_WAITS = f"""WITH {UPDATES},
declared AS (
    SELECT child_id AS id, min(seq) AS declared_seq, arg_min(sent_at, seq) AS declared_at
    FROM updates GROUP BY ALL
)
SELECT id, min(seq) AS named_seq, declared_seq,
       greatest(epoch_us(declared_at) - epoch_us(arg_min(sent_at, seq)), 0) // 1000 AS wait_ms,
       count(DISTINCT child_id) AS waiting_children
FROM declared JOIN updates ON parent_id = id AND seq < declared_seq
GROUP BY id, declared_seq, declared_at"""

FLAPPING_CHILDREN = f"""WITH {UPDATES}, {PRIORS},
marked AS (
    SELECT *, parent_id IS NOT DISTINCT FROM lag(parent_id, 2) OVER earlier AS is_bounce
    FROM changes WINDOW earlier AS (PARTITION BY child_id ORDER BY seq)
),
streaks AS (
    SELECT *, count(*) FILTER (is_bounce) OVER (PARTITION BY child_id, streak_no) AS streak
    FROM (SELECT *, count(*) FILTER (NOT is_bounce) OVER earlier AS streak_no
          FROM marked WINDOW earlier AS (PARTITION BY child_id ORDER BY seq))
)
SELECT child_id, count(old_parent_id) AS move_count, count(*) FILTER (is_bounce) AS bounce_count,
       max(streak) AS longest_streak, count(DISTINCT parent_id) AS parent_count
FROM streaks GROUP BY child_id HAVING bool_or(is_bounce)"""

DAILY_PROFILE = f"""WITH {UPDATES}, {PRIORS},
kinds AS (
    SELECT sent_at, child_id, CASE WHEN old_parent_id IS NULL THEN 'first'
           WHEN old_parent_id = parent_id THEN 'repeat' ELSE 'move' END AS kind
    FROM priors
    UNION ALL SELECT sent_at, child_id, 'self_parent' FROM updates WHERE child_id = parent_id
    UNION ALL SELECT sent_at, child_id, 'rejected' FROM (SELECT DISTINCT * FROM edge_log)
              WHERE seq NOT IN (SELECT seq FROM updates)
)
SELECT {utc_date("sent_at")} AS sent_day, kind, count(*) AS update_count,
       count(DISTINCT child_id) AS child_count
FROM kinds GROUP BY ALL"""

DELIVERY_HEALTH = f"""WITH {UPDATES},
late AS (
    SELECT u.seq FROM updates u SEMI JOIN updates newer
    ON newer.child_id = u.child_id AND newer.seq > u.seq AND newer.batch_no < u.batch_no
)
SELECT batch_no, count(*) AS row_count, count(*) - count(DISTINCT seq) AS copy_count,
       count(DISTINCT seq) FILTER (seq NOT IN (SELECT seq FROM updates)) AS rejected_count,
       count(DISTINCT seq) FILTER (seq IN (SELECT seq FROM late)) AS late_count
FROM edge_log GROUP BY batch_no"""

SIMILAR_PARENTS = f"""WITH {UPDATES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY parent_id) AS size
    FROM (SELECT DISTINCT parent_id, child_id FROM updates
          WHERE parent_id NOT IN ('__root__', child_id))
    QUALIFY size >= 3
)
SELECT a.parent_id AS parent_a, b.parent_id AS parent_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM held a JOIN held b ON a.child_id = b.child_id AND a.parent_id < b.parent_id
GROUP BY a.parent_id, b.parent_id, a.size, b.size HAVING similarity >= 0.5"""

# Exact values for validating the hot parent and tenure quantile estimates.
UPDATES_PER_PARENT = f"""WITH {UPDATES}
SELECT parent_id, count(*) AS update_count FROM updates GROUP BY ALL"""

TENURES_PER_DAY = f"""WITH {UPDATES}, {PRIORS},
tenures AS (
    SELECT sent_at, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER earlier) AS micros
    FROM changes WINDOW earlier AS (PARTITION BY child_id ORDER BY seq)
)
SELECT {utc_date("sent_at")} AS move_day, list_sort(list(greatest(micros, 0) // 1000)) AS tenures_ms
FROM tenures WHERE micros IS NOT NULL GROUP BY ALL"""
