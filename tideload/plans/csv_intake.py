"""Load validated CSV records and quarantine the invalid ones."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.frames import cached
from tideload.operators.csv_records import accepted, rejected
from tideload.plans.job import Target
from tideload.targets import open_target

log = logging.getLogger(__name__)


class IntakeCounts(NamedTuple):
    loaded: int
    rejected: int


def load_validated_records(
    validated_df: DataFrame,
    target: Target,
    quarantine: Target,
    commit_id: str | None = None,
) -> IntakeCounts:
    """Write valid records to `target` and invalid ones, with their reason and raw text, to `quarantine`.

    `validated_df` comes from `validate_records` or `validate_inferred_records` and is parsed once for both writes.
    The quarantine is committed first, so a file is never loaded without its rejected records being saved.
    """
    spark = validated_df.sparkSession
    is_invalid = F.col("reason").isNotNull()
    with cached(
        validated_df.withColumn("raw_text", F.when(is_invalid, F.col("raw_text")))
    ) as records_df:
        open_target(spark, quarantine).load(rejected(records_df), commit_id)
        open_target(spark, target).load(accepted(records_df), commit_id)
        counts = IntakeCounts(
            *records_df.agg(F.count_if(~is_invalid), F.count_if(is_invalid)).first()
        )
    log.info(
        "Loaded %s records into %s and rejected %s",
        f"{counts.loaded:,}",
        target.label,
        f"{counts.rejected:,}",
    )
    return counts
