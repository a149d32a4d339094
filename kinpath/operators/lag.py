"""Find periods in which a node's published lineage was out of sync with its parent's."""

from pyspark.sql import DataFrame

from kinpath.operators.feed import with_parent_id
from kinpath.operators.joins import Span, skew_join, span_join
from kinpath.operators.ordered import OrderedRows, lead_scan, lag_scan
from kinpath.operators.timeline import MAX_VALID_TO
from kinpath.storage.scratch import materialize


def find_lag_periods(feed: DataFrame) -> DataFrame:
    """Return ``id, start_offset, parent_id, end_offset, lag_ms`` for each lag period.

    ``end_offset`` and ``lag_ms`` are null for ongoing periods.

    Once a version and its parent are both published, the version lags whenever its lineage does not
    extend the parent's. Each version is joined only to the parent versions it extends, so a
    frequently updated parent is not paired with all its stale children on every change.
    """
    versions = _versions(feed)
    children = with_parent_id(versions)
    first_versions = versions.where("is_first").selectExpr(
        "id AS parent_id", "valid_from AS debut", "at AS debut_at"
    )
    both_published = (
        "greatest(valid_from, debut)",
        "IF(debut > valid_from, debut_at, at)",
    )
    lag_events = skew_join(
        children, first_versions, "parent_id", where="debut <= valid_to"
    ).selectExpr("id", "parent_id", *both_published, "1 AS rank")
    # Among a node's events at the same offset, the highest rank wins. Only rank 1 means lagging.
    publish_events = versions.selectExpr(
        "id",
        "string(NULL) AS parent_id",
        "valid_from AS start_offset",
        "at",
        "0 AS rank",
    )
    events = publish_events.union(lag_events).union(
        _build_sync_events(children, versions)
    )
    return (
        OrderedRows.by(materialize(events), ["id"], "start_offset", prefer="rank")
        .scan(was_lagging=lag_scan("rank = 1"))
        .where("(rank = 1) != coalesce(was_lagging, false)")
        .scan(end_offset=lead_scan("start_offset"), end_at=lead_scan("at"))
        .where("rank = 1")
        .define(lag_ms="IF(end_at < at, 0, (end_at - at) DIV 1000)")
        .rows.select("id", "start_offset", "parent_id", "end_offset", "lag_ms")
    )


def _versions(feed: DataFrame) -> DataFrame:
    """Return one row per lineage change, with its validity interval in offsets and timestamps."""
    records = feed.selectExpr(
        "id",
        "lineage",
        "record_offset AS valid_from",
        "unix_micros(published_at) AS at",
    )
    return materialize(
        OrderedRows.by(records, ["id"], "valid_from")
        .scan(before=lag_scan("struct(lineage)"))
        .where("before IS NULL OR NOT before.lineage <=> lineage")
        .scan(next_from=lead_scan("valid_from"), next_at=lead_scan("at"))
        .define(
            valid_to=f"coalesce(next_from - 1, {MAX_VALID_TO}L)",
            is_first="before IS NULL",
        )
        .rows.drop("before", "next_from")
    )


def _build_sync_events(children: DataFrame, versions: DataFrame) -> DataFrame:
    """Build events for when a version goes in and out of sync with its parent's lineage."""
    expected_lineages = versions.selectExpr(
        "array_append(lineage, id) AS lineage",
        "valid_from AS offered_from",
        "valid_to AS offered_to",
        "at AS offered_at",
        "next_at AS withdrawn_at",
    )
    child_span = Span("valid_from", "valid_to")
    parent_span = Span("offered_from", "offered_to")
    sync_start = "greatest(valid_from, offered_from), IF(offered_from > valid_from, offered_at, at), 2"
    sync_end = "IF(offered_to < valid_to, offered_to + 1, NULL), withdrawn_at, 1"
    return (
        span_join(
            children, child_span, expected_lineages, parent_span, "lineage", "inner"
        )
        .selectExpr(
            "id",
            "parent_id",
            f"stack(2, {sync_start}, {sync_end}) AS (start_offset, at, rank)",
        )
        .where("start_offset IS NOT NULL")
    )
