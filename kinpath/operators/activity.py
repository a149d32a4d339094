"""Activity metrics for the update log, by update type and by originating node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_distinct,
    expr,
    percentile_approx,
    when,
)

from kinpath.functions.ids import is_valid_edge, is_self_parent, parent_or_root
from kinpath.functions.times import elapsed_ms, utc_date
from kinpath.operators.joins import join_lookup_table
from kinpath.operators.ordered import (
    OrderedRows,
    max_before,
    min_before,
    lag_scan,
    sum_before,
)
from kinpath.operators.transitions import get_ordered_changes, with_old_parent
from kinpath.storage.scratch import materialize

# Accuracy of the quantile sketches. The relative rank error is the reciprocal of this value.
_QUANTILE_ACCURACY = 10_000


def daily_profile(log: DataFrame) -> DataFrame:
    """Compute ``sent_day, kind, update_count, child_count`` over the distinct rows of a raw log."""
    log = log.select(
        "seq", "child_id", "parent_id", utc_date("sent_at").alias("sent_day")
    )
    log = log.withColumns({"is_valid": is_valid_edge(), "parent_id": parent_or_root()})
    invalid_or_self_parent = log.where(~col("is_valid") | is_self_parent()).distinct()
    classified = invalid_or_self_parent.unionByName(
        with_old_parent(log.where("is_valid")).rows, allowMissingColumns=True
    ).selectExpr(
        "sent_day",
        "child_id",
        """CASE WHEN NOT is_valid THEN 'rejected'
                WHEN child_id = parent_id THEN 'self_parent'
                WHEN old_parent_id IS NULL THEN 'first'
                WHEN old_parent_id = parent_id THEN 'repeat'
                ELSE 'move' END AS kind""",
    )
    return classified.groupBy("sent_day", "kind").agg(
        expr("count(*) AS update_count"),
        expr("count(DISTINCT child_id) AS child_count"),
    )


def delivery_health(log: DataFrame) -> DataFrame:
    """Count the total, duplicate, rejected and late rows per ``batch_no``.

    An update is late if an earlier batch contained a newer update for the same child.
    """
    newest_first = log.where(is_valid_edge()).selectExpr(
        "child_id", "-seq AS age", "batch_no"
    )
    accepted_counts = (
        OrderedRows.by(newest_first, ["child_id"], "age")
        .scan(overtaken_in=min_before("batch_no"))
        .rows.groupBy("batch_no")
        .agg(
            expr("count(*) AS accepted"),
            expr("count_if(overtaken_in < batch_no) AS late"),
        )
    )
    received_counts = log.groupBy("batch_no").agg(
        expr("count(*) AS row_count"),
        count_distinct(when(~is_valid_edge(), col("seq"))).alias("rejected_count"),
    )
    return received_counts.join(accepted_counts, "batch_no", "left").selectExpr(
        "batch_no",
        "row_count",
        "row_count - rejected_count - coalesce(accepted, 0) AS copy_count",
        "rejected_count",
        "coalesce(late, 0) AS late_count",
    )


def republish_costs(versions: DataFrame) -> DataFrame:
    """Count the lineage ``versions`` each child caused: the total and the maximum per update."""
    per_update = versions.groupBy("cause_id", "seq").count()
    return per_update.groupBy(expr("cause_id AS child_id")).agg(
        expr("count(*) AS update_count"),
        expr("sum(count) AS version_count"),
        expr("max(count) AS largest_burst"),
    )


def flapping_children(updates: DataFrame) -> DataFrame:
    """Find children that moved directly back to their previous parent."""
    changes = (
        get_ordered_changes(updates.selectExpr("seq", "child_id", "parent_id"))
        .scan(last_left=lag_scan("old_parent_id"), move_no=sum_before("1"))
        .define(is_bounce="parent_id <=> last_left")
        .scan(last_steady_no=max_before("IF(is_bounce, NULL, move_no)"))
    )
    return (
        changes.rows.groupBy("child_id")
        .agg(
            expr("max(move_no) AS move_count"),
            expr("count_if(is_bounce) AS bounce_count"),
            expr("max(IF(is_bounce, move_no - last_steady_no, 0)) AS longest_streak"),
            expr("count(DISTINCT parent_id) AS parent_count"),
        )
        .where("bounce_count > 0")
    )


def tenure_quantiles(
    updates: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute daily move counts and approximate percentiles of time spent under the old parent."""
    moves = (
        get_ordered_changes(
            updates.selectExpr("seq", "child_id", "parent_id", "sent_at")
        )
        .scan(arrived_at=lag_scan("sent_at"))
        .where("old_parent_id IS NOT NULL")
        .rows.select(
            utc_date("sent_at").alias("move_day"),
            elapsed_ms("arrived_at", "sent_at").alias("ms"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = moves.groupBy("move_day").agg(
        expr("count(*) AS move_count"),
        percentile_approx("ms", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    exprs = (
        f"quantiles[{i}] AS p{percentile}_ms"
        for i, percentile in enumerate(percentiles)
    )
    return daily_stats.selectExpr("move_day", "move_count", *exprs)


def late_parent_waits(updates: DataFrame) -> DataFrame:
    """Find parents referenced before being declared, with the wait time and waiting child count."""
    references = updates.selectExpr(
        "seq",
        "sent_at",
        "stack(2, child_id, true, parent_id, false) AS (parent_id, as_child)",
    )
    late_parents = (
        references.groupBy("parent_id")
        .agg(
            expr("min(seq) FILTER (WHERE NOT as_child) AS named_seq"),
            expr("min(seq) FILTER (WHERE as_child) AS declared_seq"),
            expr("min_by(sent_at, seq) FILTER (WHERE NOT as_child) AS named_at"),
            expr("min_by(sent_at, seq) FILTER (WHERE as_child) AS declared_at"),
        )
        .where("named_seq < declared_seq")
        .withColumn("wait_ms", elapsed_ms("named_at", "declared_at"))
        .drop("named_at", "declared_at")
    )
    edges = updates.selectExpr("seq", "child_id", "parent_id")
    return (
        join_lookup_table(edges, materialize(late_parents), "parent_id")
        .where("seq < declared_seq")
        .groupBy(expr("parent_id AS id"), "named_seq", "declared_seq", "wait_ms")
        .agg(expr("count(DISTINCT child_id) AS waiting_children"))
    )


def hot_parents(updates: DataFrame, min_share: float) -> DataFrame:
    """Find parents with at least ``min_share`` of the updates.

    The total is approximate, so parents with over half that share may also be returned. Candidates
    are selected from counts that include duplicates, and only their rows are then shuffled for an
    exact count.
    """
    parent_refs = updates.selectExpr("seq", "parent_id")
    approx_total = parent_refs.agg(approx_count_distinct("seq", rsd=0.02)).first()[0]
    meets_threshold = f"update_count >= {0.75 * min_share * approx_total}"
    raw_counts = parent_refs.groupBy("parent_id").agg(expr("count(*) AS update_count"))
    candidates = materialize(raw_counts.where(meets_threshold).drop("update_count"))
    return (
        join_lookup_table(parent_refs, candidates, "parent_id", "left_semi")
        .groupBy("parent_id")
        .agg(expr("count(DISTINCT seq) AS update_count"))
        .where(meets_threshold)
    )
