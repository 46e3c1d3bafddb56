"""A backoff model that predicts from categorical features, using the most specific group with enough training rows.

Training is a single aggregation and the model is a table of rules, so neither limits feature cardinality,
and an analyst can see why a row got its prediction.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping_id, lit, struct

from landfall.functions.values import map_code_to_label
from landfall.operators.histograms import median, add_cumulative_counts
from landfall.runtime.scratch import materialize


@dataclass(frozen=True)
class Context:
    """A backoff level: the columns to group by, and the minimum number of training rows per group."""

    columns: tuple[str, ...]
    min_rows: int


Summary = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Aggregates ``*keys, outcome, count`` to ``*keys, prediction, support``."""


def most_frequent(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict the mode of each group, breaking ties by the smallest outcome."""
    mode = F.min(struct(-col("count"), "outcome"))
    return counts.groupBy(*keys).agg(
        mode["outcome"].alias("prediction"), F.sum("count").alias("support")
    )


def middle_value(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict the group median, which minimizes absolute error on a linear or log scale and is robust to outliers."""
    cumulative_counts = add_cumulative_counts(counts, keys, "outcome")
    return cumulative_counts.groupBy(*keys).agg(
        median("outcome").alias("prediction"), F.sum("count").alias("support")
    )


def _feature_columns(contexts: Sequence[Context]) -> list[str]:
    return list(dict.fromkeys(name for context in contexts for name in context.columns))


def _grouping_id(columns: Sequence[str], features: Sequence[str]) -> int:
    """Return Spark's grouping id for ``columns``: one bit per feature, set if it is not in the grouping set."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(features)) if name not in columns
    )


@dataclass(frozen=True)
class BackoffModel:
    """A fitted model. ``rules`` holds ``level``, the features, ``prediction`` and ``support`` (training row count)."""

    contexts: Sequence[Context]
    rules: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        outcome_col: str,
        contexts: Sequence[Context],
        summary: Summary,
    ) -> "BackoffModel":
        """Fit rules for ``contexts``, ordered from most to least specific, plus a global fallback rule."""
        features = _feature_columns(contexts)
        grouping_sets = [[*context.columns, "outcome"] for context in contexts] + [
            ["outcome"]
        ]
        counts = (
            train_df.groupBy(*features, col(outcome_col).alias("outcome"))
            .count()
            .groupingSets(grouping_sets, "outcome", *features)
            .agg(
                grouping_id().cast("int").alias("level"), F.sum("count").alias("count")
            )
        )
        min_support = map_code_to_label(
            col("level"),
            {
                _grouping_id(context.columns, features): context.min_rows
                for context in contexts
            },
        )
        rules = summary(counts, ["level", *features]).filter(
            col("support") >= coalesce(min_support, lit(1))
        )
        return cls(contexts, materialize(rules))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``. Null is its own category; unseen values back off to a broader rule."""
        features = _feature_columns(self.contexts)
        input_columns, candidates = df.columns, []
        for context in self.contexts:
            level = _grouping_id(context.columns, features)
            rule_col = f"_rule_{level}"
            rules = self.rules.filter(col("level") == level).select(
                struct("*").alias(rule_col)
            )
            df = df.join(
                rules,
                [col(key).eqNullSafe(col(rule_col)[key]) for key in context.columns],
                "left",
            )
            candidates.append(col(rule_col)["prediction"])
        fallback = (
            self.rules.filter(col("level") == _grouping_id((), features))
            .select("prediction")
            .scalar()
        )
        return df.select(
            *input_columns, coalesce(*candidates, fallback).alias(output_col)
        )
