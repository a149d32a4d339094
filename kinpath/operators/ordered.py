"""Skew-tolerant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. Here only non-hot keys are processed that
way, with one shuffle and one sort regardless of how many steps are chained. Rows of hot keys are
range-partitioned into slices on the order column. Each slice is scanned independently, and a
one-row summary per slice is used to combine results across slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, when
from pyspark.sql.types import ArrayType

from kinpath.operators.hot_keys import HotKeys
from kinpath.operators.latest import get_latest_records
from kinpath.storage.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """SQL templates for a value computed from a row's preceding or following rows.

    ``window`` computes it from ``value``, ``summary`` aggregates a slice to a single value, and
    ``merge`` combines the result ``within`` a slice with the result ``across`` slices.
    """

    value: str
    window: str
    summary: str
    merge: str
    result: str = "{}"


def lag_scan(value: str) -> Scan:
    """Build a scan for ``value`` on the previous row; null on a key's first row."""
    return _offset_scan(value, "lag", "max_by")


def lead_scan(value: str) -> Scan:
    """Build a scan for ``value`` on the next row; null on a key's last row."""
    return _offset_scan(value, "lead", "min_by")


def _offset_scan(value: str, offset_func: str, summary_func: str) -> Scan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    return Scan(
        f"named_struct('value', {value})",
        offset_func + "({value}) OVER ({over})",
        summary_func + "({value}, struct({order}))",
        "coalesce({within}, {across})",
        "({}).value",
    )


def sum_before(value: str) -> Scan:
    """Build a scan for the sum of ``value`` over preceding rows; 0 on a key's first row."""
    window = "coalesce(sum({value}) OVER ({over} " + _PRECEDING_ROWS_FRAME + "), 0)"
    return Scan(value, window, "sum({value})", "{within} + {across}")


def max_before(value: str) -> Scan:
    """Build a scan for the maximum ``value`` over preceding rows; null on a key's first row."""
    window = "max({value}) OVER ({over} " + _PRECEDING_ROWS_FRAME + ")"
    return Scan(value, window, "max({value})", "greatest({within}, {across})")


def min_before(value: str) -> Scan:
    """Build a scan for the minimum ``value`` over preceding rows; null on a key's first row."""
    window = "min({value}) OVER ({over} " + _PRECEDING_ROWS_FRAME + ")"
    return Scan(value, window, "min({value})", "least({within}, {across})")


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Start with ``by``, chain steps, and finish with ``rows``::

        OrderedRows.by(updates, ["child_id"], "seq").scan(old_parent_id=lag_scan("parent_id")).rows

    ``whole`` holds the rows of non-hot keys and ``sliced`` holds those of hot keys, if any.
    ``is_spread`` is true when the slices are already distributed across ``tasks`` partitions.
    """

    keys: tuple[str, ...]
    order: str
    whole: DataFrame
    sliced: DataFrame | None = None
    tasks: int = 1
    is_spread: bool = False

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: str,
        *,
        prefer: str | None = None,
        like: DataFrame | None = None,
    ) -> OrderedRows:
        """Sort ``rows`` within each key and deduplicate on ``keys`` and ``order``.

        Keys must be non-null. The row with the highest ``prefer`` is kept, with nulls ranked
        lowest. Without ``prefer``, tied rows must be exact duplicates. Pass ``like`` to detect hot
        keys on another DataFrame when ``rows`` is expensive to compute.
        """
        hot_keys = HotKeys.find(rows if like is None else like, keys, draw=order)
        is_hot = hot_keys.test(keys) if hot_keys else "false"
        # Non-hot keys use a key hash as their slice id, which speeds up the sort.
        unsliced = rows.where(f"NOT {is_hot}").repartition(*keys)
        unsliced = unsliced.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _slice")
        ordered = cls(
            tuple(keys),
            order,
            _deduplicate_ties(unsliced, keys, order, prefer),
            tasks=hot_keys.tasks,
        )
        if not hot_keys:
            return ordered

        hot_rows = rows.where(is_hot)
        split_points = list(dict.fromkeys(hot_keys.drawn))
        if len(split_points) < len(hot_keys.drawn) or not split_points:
            # There are enough tied rows to skew their slice, so deduplicate before the shuffle.
            hot_rows = get_latest_records(
                hot_rows, [order, *keys], f"struct({prefer or order})"
            )
        sliced = ordered._spread(_with_slice(hot_rows, order, split_points))
        return replace(
            ordered,
            sliced=_deduplicate_ties(sliced, keys, order, prefer),
            is_spread=True,
        )

    @property
    def rows(self) -> DataFrame:
        unsliced = self.whole.drop("_slice")
        return (
            unsliced
            if self.sliced is None
            else unsliced.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: str) -> OrderedRows:
        return self._each(lambda rows: rows.where(condition))

    def define(self, **expressions: str) -> OrderedRows:
        """Add columns computed from row-level SQL expressions."""
        aliased_exprs = [
            f"{expression} AS {name}" for name, expression in expressions.items()
        ]
        return self._each(lambda rows: rows.selectExpr("*", *aliased_exprs))

    def drop(self, *columns: str) -> OrderedRows:
        return self._each(lambda rows: rows.drop(*columns))

    def scan(self, **scans: Scan) -> OrderedRows:
        """Add window columns computed from each row's preceding or following rows."""
        window_spec = (
            f"PARTITION BY _slice, {', '.join(self.keys)} ORDER BY {self.order}"
        )
        window_exprs = {
            name: s.window.format(value=s.value, over=window_spec)
            for name, s in scans.items()
        }
        result_exprs = (
            f"{scan.result.format(window_exprs[name])} AS {name}"
            for name, scan in scans.items()
        )
        scanned = replace(self, whole=self.whole.selectExpr("*", *result_exprs))
        if self.sliced is None:
            return scanned
        partitioned = self.sliced if self.is_spread else self._spread(self.sliced)
        partial = partitioned.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in window_exprs.items())
        )
        return replace(
            scanned, sliced=self._carry(materialize(partial), scans), is_spread=False
        )

    def runs(self, value: str, *, before: str, length: str) -> OrderedRows:
        """Keep the first row of each run of consecutive rows with the same non-null ``value``.

        ``before`` and ``length`` name the output columns for the previous run's value and the
        current run's row count.
        """
        return (
            self.scan(
                **{before: lag_scan(value)},
                _row=sum_before("1"),
                _more=lead_scan("true"),
            )
            .define(_starts=f"NOT {before} <=> {value}")
            .where("_starts OR _more IS NULL")
            .scan(_next_run=lead_scan("IF(_starts, _row, _row + 1)"))
            .where("_starts")
            .define(**{length: "coalesce(_next_run - _row, 1)"})
            .drop("_row", "_more", "_starts", "_next_run")
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def _spread(self, sliced: DataFrame) -> DataFrame:
        """Repartition explicitly by slice. Slices compress so well that AQE would coalesce them."""
        return sliced.repartitionById(self.tasks, "_slice")

    def _carry(self, partial: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Merge each slice's partial results with the summaries of the key's other slices."""
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"
        summary_exprs = []
        carry_exprs = []
        merge_exprs = {}
        for name, scan in scans.items():
            carry_column = f"_carry_{name}"
            summary = scan.summary.format(value=scan.value, order=self.order)
            summary_exprs.append(F.expr(f"{summary} AS {carry_column}"))
            carry_exprs.append(
                f"{scan.window.format(value=carry_column, over=window_spec)} AS {carry_column}"
            )
            merge_exprs[name] = F.expr(
                scan.result.format(scan.merge.format(within=name, across=carry_column))
            )
        slice_keys = ["_slice", *self.keys]
        carry_values = (
            partial.groupBy(*slice_keys)
            .agg(*summary_exprs)
            .selectExpr(*slice_keys, *carry_exprs)
        )
        joined = partial.join(materialize(carry_values), slice_keys)
        return joined.withColumns(merge_exprs).selectExpr(*partial.columns)


def _deduplicate_ties(
    rows: DataFrame, keys: Sequence[str], order: str, prefer: str | None
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order``, using a sort that all later windows reuse."""
    order_by = f"{order}, {prefer} DESC" if prefer else order
    previous_order = f"lag({order}) OVER (PARTITION BY _slice, {', '.join(keys)} ORDER BY {order_by})"
    flagged = rows.selectExpr("*", f"{previous_order} = {order} AS _is_tie")
    return flagged.where("_is_tie IS NOT TRUE").drop("_is_tie")


def _with_slice(rows: DataFrame, order: str, split_points: list) -> DataFrame:
    """Add ``_slice``, the number of split points at or before each row, using binary search."""
    rows = rows.withColumn("_slice", lit(0))
    # A JSON string reaches the JVM in one call, and the optimizer constant-folds it into an array.
    bounds = from_json(
        lit(json.dumps(split_points)), ArrayType(rows.schema[order].dataType)
    )
    for bit in reversed(range(len(split_points).bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        should_advance = get(bounds, candidate_slice - 1) <= col(order)
        rows = rows.withColumn(
            "_slice", when(should_advance, candidate_slice).otherwise(col("_slice"))
        )
    return rows
