"""DuckDB SQL for the model-independent columns of the move risk result at the default cutoff."""

from kinpath.plans.common_sql import UPDATES

MOVE_OUTCOMES = f"""WITH {UPDATES},
past AS (
    SELECT *, parent_id != lag(parent_id) OVER (PARTITION BY child_id ORDER BY seq) AS is_move
    FROM updates WHERE sent_at < TIMESTAMPTZ '2025-03-26 00:00:00+00'
),
later AS (FROM updates ANTI JOIN past USING (seq)),
children AS (
    SELECT child_id, arg_max(parent_id, seq) AS parent_id, count(*) FILTER (is_move) AS past_moves
    FROM past GROUP BY child_id
)
SELECT child_id, past_moves,
       EXISTS (FROM later l WHERE l.child_id = c.child_id AND l.parent_id != c.parent_id) AS moved
FROM children c"""
