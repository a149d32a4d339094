"""Temporal queries on the hierarchy.

Time is any integer expression over an update: its seq, batch number or timestamp. The state at a
given time is built from the updates up to that time, with the highest seq taking precedence. A
*span* is a node's state from ``valid_from`` to ``valid_to``, inclusive. All spans are resolved in
one upward traversal, so cost scales with the number of changes rather than the number of states.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kinpath.functions.ids import ROOT, UNDEFINED
from kinpath.operators.climb import greatest, topmost
from kinpath.operators.edges import aggregate_by_node
from kinpath.operators.joins import (
    Span,
    find_high_churn_keys,
    span_join,
    join_lookup_table,
)
from kinpath.operators.latest import aggregate_by
from kinpath.operators.lineage import build_lineage_links, resolve_lineages
from kinpath.operators.ordered import OrderedRows, lead_scan, max_before, lag_scan
from kinpath.storage.scratch import materialize, materialize_with_metrics

MAX_VALID_TO = 2**63 - 1

_VALIDITY_SPAN = Span("valid_from", "valid_to")
_NO_ANCESTORS = "CAST(array() AS ARRAY<STRING>)"


def span_end() -> Column:
    """Return the exclusive end of a span, or null if the span is open-ended."""
    return F.expr(f"nullif(valid_to, {MAX_VALID_TO}L) + 1")


def build_parent_spans(
    updates: DataFrame, time_expr: str, *, with_cause: bool = False
) -> DataFrame:
    """Build each node's parent history, starting from its first appearance in the log.

    Returns ``id, parent_id, valid_from, valid_to``. The parent is the undefined id while the node
    is its own parent or has no parent assigned. ``with_cause`` adds ``cause``, a struct with the
    seq and child id of the update that opened the span.
    """
    cause_exprs = ["struct(seq, child_id)"] if with_cause else []
    assignments = updates.selectExpr(
        "child_id AS id",
        f"bigint({time_expr}) AS valid_from",
        "seq",
        f"IF(parent_id = child_id, '{UNDEFINED}', parent_id) AS parent_id",
        *(f"{expr} AS cause" for expr in cause_exprs),
    )
    # Treat a parent reference as an update with a null seq, so any real update takes precedence.
    parent_refs = (
        updates.where(f"parent_id != '{ROOT}'")
        .groupBy(F.expr("parent_id AS id"))
        .agg(
            F.expr(f"min(bigint({time_expr})) AS valid_from"),
            *(F.expr(f"min({expr}) AS cause") for expr in cause_exprs),
        )
        .withColumn("parent_id", lit(UNDEFINED))
    )
    events = assignments.unionByName(parent_refs, allowMissingColumns=True)
    return (
        OrderedRows.by(events, ["id"], "valid_from", prefer="seq", like=assignments)
        .scan(held=max_before("struct(seq, parent_id)"))
        .where(
            "held IS NULL OR (struct(seq, parent_id) > held AND parent_id != held.parent_id)"
        )
        .scan(next_from=lead_scan("valid_from"))
        .define(valid_to=f"coalesce(next_from - 1, {MAX_VALID_TO}L)")
        .rows.drop("seq", "held", "next_from")
    )


def build_lineage_spans(updates: DataFrame, time_expr: str) -> DataFrame:
    """Return ``id, lineage, valid_from, valid_to`` for every lineage version of each node."""
    return _merge_cycle_spans(
        resolve_lineages(build_lineage_links(build_parent_spans(updates, time_expr)))
    )


def _merge_cycle_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent spans with a null lineage. All other adjacent spans differ in lineage."""
    spans = materialize(spans)
    cycle_spans = spans.where("lineage IS NULL").drop("lineage")
    merged = (
        OrderedRows.by(cycle_spans, ["id"], "valid_from")
        .scan(last_to=lag_scan("valid_to"), next_from=lead_scan("valid_from"))
        .define(
            opens="NOT last_to + 1 <=> valid_from",
            closes="NOT next_from - 1 <=> valid_to",
        )
        .where("opens OR closes")
        .scan(final_to=lead_scan("valid_to"))
        .where("opens")
        .rows.withColumn("valid_to", F.expr("IF(closes, valid_to, final_to)"))
        .selectExpr(*cycle_spans.columns)
    )
    return spans.where("lineage IS NOT NULL").unionByName(
        merged, allowMissingColumns=True
    )


def build_lineage_versions(updates: DataFrame) -> DataFrame:
    """Return ``id, seq, cause_id, lineage``: each lineage version and the update that caused it."""
    links = build_lineage_links(build_parent_spans(updates, "seq", with_cause=True))
    versions = _merge_cycle_spans(resolve_lineages(links, {"cause": greatest}))
    return versions.selectExpr(
        "id", "valid_from AS seq", "cause.child_id AS cause_id", "lineage"
    )


def with_lineage_at(
    events: DataFrame, node_col: str, as_of: str, updates: DataFrame, time_expr: str
) -> DataFrame:
    """Point-in-time join each event to the ``lineage`` of its ``node_col`` at time ``as_of``.

    ``is_node`` is false and the lineage is null if the id had not appeared in the log by then.
    """
    links = materialize(build_lineage_links(build_parent_spans(updates, time_expr)))
    parents = links.selectExpr("up AS id").distinct()
    high_churn_parents = find_high_churn_keys(links, "id", "valid_from").join(
        parents, "id", "left_semi"
    )
    high_churn_parents, metrics = materialize_with_metrics(
        high_churn_parents.select("id"), parents="count(*)"
    )
    if metrics["parents"]:
        return _resolve_lineage_by_segment(
            events, node_col, as_of, links, high_churn_parents
        )
    versions = materialize(
        resolve_lineages(links, few_spans=True).withColumnRenamed("id", node_col)
    )
    matched = span_join(events, Span(as_of, as_of), versions, _VALIDITY_SPAN, node_col)
    return matched.selectExpr(
        *events.columns, "lineage", "valid_from IS NOT NULL AS is_node"
    )


def _resolve_lineage_by_segment(
    events: DataFrame,
    node_col: str,
    as_of: str,
    links: DataFrame,
    high_churn_parents: DataFrame,
) -> DataFrame:
    """Implement ``with_lineage_at`` for a hierarchy in which some parents move frequently.

    Each move creates a new lineage version for every descendant, so the versions could far
    outnumber the events. Instead, resolve lineages only up to the nearest high-churn parent, then
    iteratively prepend that parent's lineage as of each event's time.
    """
    marked_links = join_lookup_table(
        links, high_churn_parents.selectExpr("id AS up", "id AS stop"), "up", "left"
    )
    truncated_links = marked_links.withColumn(
        "up", F.expr("IF(stop IS NULL, up, NULL)")
    )
    resolved = resolve_lineages(truncated_links, {"stop": topmost}, few_spans=True)
    segments = materialize(
        resolved.selectExpr("id AS _node", "lineage AS leg", "stop", *_VALIDITY_SPAN)
    )
    high_churn_segments = materialize(
        join_lookup_table(
            segments, high_churn_parents.selectExpr("id AS _node"), "_node", "left_semi"
        )
    )

    pending = events.selectExpr(
        "*", f"{node_col} AS _node", f"{_NO_ANCESTORS} AS lineage"
    )
    completed = []
    while True:
        is_cycle = "array_contains(lineage, stop)"
        extended = span_join(
            pending, Span(as_of, as_of), segments, _VALIDITY_SPAN, "_node"
        ).selectExpr(
            *events.columns,
            f"IF({is_cycle}, NULL, stop) AS _node",
            f"IF({is_cycle}, NULL, concat(leg, lineage)) AS lineage",
            "valid_from IS NOT NULL AS is_node",
        )
        materialized, metrics = materialize_with_metrics(
            extended, walking="count(_node)"
        )
        completed.append(materialized.where("_node IS NULL").drop("_node"))
        if not metrics["walking"]:
            return reduce(DataFrame.union, completed)
        pending = materialized.where("_node IS NOT NULL").drop("is_node")
        segments = high_churn_segments


def compare_states(
    updates: DataFrame, is_earlier: Column, *, later_wins: bool = False
) -> DataFrame:
    """Return the nodes whose lineage differs between the earlier updates and all ``updates``.

    With ``later_wins``, a later update overrides an earlier one regardless of seq. The columns
    are ``id, is_new, has_moved, old_lineage, new_lineage``, where ``has_moved`` means the node's
    own parent changed. Lineages shared by both states are resolved only once.
    """
    new_parent_filter = "NOT is_earlier" if later_wins else "true"
    nodes = aggregate_by_node(
        updates.withColumn("is_earlier", is_earlier),
        as_child={
            "old": "max_by(parent_id, seq) FILTER (WHERE is_earlier)",
            "new": f"max_by(parent_id, seq) FILTER (WHERE {new_parent_filter})",
        },
        as_parent={"is_parent": "any(true)", "was_parent": "any(is_earlier)"},
    )
    spans = (
        nodes.selectExpr(
            "id",
            "is_parent",
            f"coalesce(old, IF(was_parent, '{UNDEFINED}', NULL)) AS old",
            f"coalesce(new, old, '{UNDEFINED}') AS new",
        )
        .selectExpr("*", "NOT old <=> new AS has_moved")
        .selectExpr(
            "id",
            "is_parent",
            "has_moved",
            """stack(2, IF(has_moved, old, NULL), 0, 0, new, IF(has_moved, 1, 0), 1)
               AS (parent_id, valid_from, valid_to)""",
        )
        .where("parent_id IS NOT NULL")
    )
    resolved = resolve_lineages(build_lineage_links(spans), few_spans=True)
    return aggregate_by(
        resolved.where("valid_from = valid_to"),
        ["id"],
        is_new="min(valid_from) = 1",
        has_moved="any(has_moved)",
        old_lineage="first(lineage) FILTER (WHERE valid_from = 0)",
        new_lineage="first(lineage) FILTER (WHERE valid_from = 1)",
    ).where("is_new OR NOT old_lineage <=> new_lineage")
