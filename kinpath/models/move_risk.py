"""Predict how likely each child is to move soon, so consumers know which lineages may go stale.

The model is a logistic regression. Training features are computed as of one ``horizon`` before the
last historical update, or the midpoint of a shorter history, and labeled with the moves made since.
The model is used only if it ranks held-out children clearly better than their past move count does;
otherwise the risk falls back to an increasing function of that count.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from math import log, sqrt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from kinpath.functions.times import MICROS_PER_DAY, sent_before
from kinpath.operators.latest import aggregate_by
from kinpath.operators.ordered import OrderedRows, lag_scan
from kinpath.storage.scratch import materialize_with_metrics

# Weights are rounded to hide floating-point noise from the nondeterministic summation order.
_DECIMALS = 4

# The AUC gain expected by chance is roughly this value divided by the square root of the minority
# class count.
_CHANCE_GAIN = 0.2

_FEATURES = {
    "log_moves": "log1p(past_moves)",
    "log_recent_moves": "log1p(recent_moves)",
    "log_updates": "log1p(update_count)",
    "log_tenure": "log1p(tenure_days)",
    "log_age": "log1p(age_days)",
    "is_parent": "int(has_children IS NOT NULL)",
    "is_self_parent": "int(parent_id = child_id)",
}


@dataclass(frozen=True)
class RiskModel:
    """A linear model of the log-odds of moving, with weights for a subset of the features."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, self.intercept)))

    def save(self, spark: SparkSession, path: str) -> None:
        values = {"intercept": self.intercept, **self.weights}
        columns = (lit(value).alias(name) for name, value in values.items())
        spark.range(1, numPartitions=1).select(*columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        weights = spark.read.parquet(path).first().asDict()
        return cls(weights.pop("intercept"), weights)


def _build_features(
    updates: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Compute each child's parent, ``past_moves`` and features from updates before ``cutoff``."""
    days_ago = (
        f"({int(cutoff.timestamp() * 1e6)}L - unix_micros(sent_at)) / {MICROS_PER_DAY}"
    )
    past = updates.where(sent_before(cutoff)).selectExpr(
        "seq", "child_id", "parent_id", f"{days_ago} AS days_ago"
    )
    is_recent = f"days_ago <= {horizon / timedelta(days=1)}"
    child_stats = (
        OrderedRows.by(past, ["child_id"], "seq")
        .scan(old_parent_id=lag_scan("parent_id"))
        .define(is_move="old_parent_id != parent_id")
        .rows.groupBy("child_id")
        .agg(
            F.expr("max_by(parent_id, seq) AS parent_id"),
            F.expr("count(*) AS update_count"),
            F.expr("count_if(is_move) AS past_moves"),
            F.expr(f"count_if(is_move AND {is_recent}) AS recent_moves"),
            F.expr("min(days_ago) FILTER (WHERE is_move IS NOT FALSE) AS tenure_days"),
            F.expr("max(days_ago) AS age_days"),
        )
    )
    parents = past.where("parent_id != child_id").selectExpr(
        "parent_id AS child_id", "true AS has_children"
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    return child_stats.join(parents.distinct(), "child_id", "left").selectExpr(
        "child_id", "parent_id", "past_moves", *feature_exprs
    )


def _build_labeled_examples(
    updates: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build features labeled with ``moved``: whether the parent changed at or after ``cutoff``."""
    future_parents = aggregate_by(
        updates.where(~sent_before(cutoff)),
        ["child_id"],
        least_parent_id="min(parent_id)",
        greatest_parent_id="max(parent_id)",
    )
    moved = F.expr(
        "(parent_id != least_parent_id OR parent_id != greatest_parent_id) IS TRUE"
    )
    features = _build_features(updates, cutoff, horizon)
    return features.join(future_parents, "child_id", "left").withColumn("moved", moved)


def train(updates: DataFrame, cutoff: datetime, horizon: timedelta) -> RiskModel:
    """Fit the model on the updates sent before ``cutoff``, ignoring later ones."""
    past = updates.where(sent_before(cutoff))
    first, last = past.selectExpr(
        "min(unix_micros(sent_at))", "max(unix_micros(sent_at))"
    ).first()
    window = min(
        horizon, timedelta(microseconds=(last - first) // 2 if first is not None else 0)
    )
    if not window:
        return _baseline_model(0.0)

    feature_cutoff = (
        datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last) - window
    )
    examples, metrics = materialize_with_metrics(
        _build_labeled_examples(past, feature_cutoff, window).selectExpr(
            *_FEATURES,
            "double(moved) AS label",
            "pmod(xxhash64(child_id), 3) = 0 AS is_held_out",
        ),
        moved="count_if(label = 1)",
        stayed="count_if(label = 0)",
        held_out_moved="count_if(label = 1 AND is_held_out)",
        held_out_stayed="count_if(label = 0 AND is_held_out)",
        mean_moves="coalesce(avg(log_moves), 0)",
    )
    # Assume the odds of moving are proportional to the length of the prediction window.
    intercept_offset = log(horizon / window)
    log_odds = log((metrics["moved"] + 1) / (metrics["stayed"] + 1))
    baseline = _baseline_model(log_odds - metrics["mean_moves"] + intercept_offset)
    holdout_counts = [metrics[f"held_out_{outcome}"] for outcome in ("moved", "stayed")]
    if (
        min(
            *holdout_counts,
            metrics["moved"] - holdout_counts[0],
            metrics["stayed"] - holdout_counts[1],
        )
        == 0
    ):
        return baseline

    fitted = _fit(examples.where("NOT is_held_out"), intercept_offset)
    validation = examples.where("is_held_out")
    auc_gain = _area_under_curve(fitted, validation) - _area_under_curve(
        baseline, validation
    )
    return fitted if auc_gain > _CHANCE_GAIN / sqrt(min(holdout_counts)) else baseline


def score(
    model: RiskModel, updates: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return ``child_id, past_moves, moved, risk`` as of ``cutoff``; ``moved`` is the label."""
    examples = _build_labeled_examples(updates, cutoff, horizon)
    return examples.select(
        "child_id", "past_moves", "moved", model.risk().alias("risk")
    )


def _baseline_model(intercept: float) -> RiskModel:
    """Return a baseline model whose odds are proportional to ``past_moves + 1``."""
    return RiskModel(round(intercept, _DECIMALS), {"log_moves": 1.0})


def _fit(examples: DataFrame, offset: float) -> RiskModel:
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(family="binomial", regParam=0.001, maxIter=25).fit(
        vectors
    )
    weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
    return RiskModel(
        round(model.intercept + offset, _DECIMALS), dict(zip(_FEATURES, weights))
    )


def _area_under_curve(model: RiskModel, examples: DataFrame) -> float:
    scored = examples.select("label", model.risk().alias("risk"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        scored
    )
