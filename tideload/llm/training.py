"""Shared training utilities for small models: bounded sampling, an optimizer, and threshold tuning on all labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of score histogram bins. Candidate thresholds are multiples of 1 / SCORE_BINS.
SCORE_BINS = 1000


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in the open interval (0, 1), deterministic across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_rows(
    df: DataFrame, sample_size: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return the `sample_size` rows with the lowest hash of `key_cols`, prefiltering to about twice that many."""
    row_hash = uniform_hash(F.lit(seed), *key_cols)
    return (
        df.where(row_hash < (2 * sample_size + 100) / max(df.count(), 1))
        .orderBy(row_hash)
        .limit(sample_size)
    )


def limit_by_bytes(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Take whole texts in deterministic hash order, up to `max_bytes` in total. The input row count must be bounded."""
    text_bytes = F.zeroifnull(F.octet_length("text"))
    sort_key = F.xxhash64("doc_id", "text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(sort_key).rowsBetween(Window.unboundedPreceding, 0)
    )
    eligible_df = sample_df.where(text_bytes <= max_bytes).withColumn(
        "_bytes", cumulative_bytes
    )
    return eligible_df.where(F.col("_bytes") <= max_bytes).drop("_bytes")


def deduplicate_labels(labels_df: DataFrame, flagged: Column) -> DataFrame:
    """Return one boolean `flagged` label per `doc_id`. Nulls are dropped and conflicting labels resolve to true."""
    non_null_df = labels_df.select(
        F.col("doc_id").cast("bigint"), flagged.alias("flagged")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("flagged").alias("flagged"))


def find_best_thresholds(
    scored_df: DataFrame,
    default: float,
    pull: float = 0.0,
    false_alarm_cost: float = 1.0,
) -> DataFrame:
    """Return the minimum-cost `threshold` for each `group`, given each row's `score` and `flagged` label.

    A false negative costs 1. `pull` is the L1 penalty per unit of distance from `default`, which regularizes groups
    with few labels. Ties resolve to the middle threshold. Only score histograms are shuffled.
    """
    candidates = np.arange(SCORE_BINS + 1) / SCORE_BINS

    def select_threshold(histogram: pd.DataFrame) -> pd.DataFrame:
        false_negatives, true_negatives = (
            np.cumsum(
                np.bincount(histogram["bin"] + 1, histogram[name], SCORE_BINS + 1)
            )
            for name in ("flagged", "clean")
        )
        cost = (
            false_negatives
            - false_alarm_cost * true_negatives
            + pull * abs(candidates - default)
        )
        best = (
            candidates[cost == cost.min()]
            if false_negatives[-1] and true_negatives[-1]
            else [default]
        )
        return pd.DataFrame(
            {"group": histogram["group"][:1], "threshold": best[len(best) // 2]}
        )

    score_bin = F.least(
        F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1)
    ).alias("bin")
    histograms_df = scored_df.groupBy(F.col("group").cast("string"), score_bin).agg(
        F.count_if("flagged").alias("flagged"),
        F.count_if(~F.col("flagged")).alias("clean"),
    )
    return histograms_df.groupBy("group").applyInPandas(
        select_threshold, "group string, threshold double"
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with in-place updates. The learning rate decays to zero over `steps`."""

    def __init__(
        self,
        parameters: Mapping[str, np.ndarray],
        rate: float,
        steps: int,
        epsilon: float = 1e-8,
    ):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.epsilon = epsilon
        self.taken = 0
        self.moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.taken)) + self.epsilon
            self.parameters[name] -= (
                learning_rate / (1 - 0.9**self.taken) * first_moment / denominator
            )
