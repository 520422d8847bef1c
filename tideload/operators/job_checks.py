"""Validate a table of job definitions in bulk against the values allowed by `plans.job`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.columns import any_of, case_when
from tideload.plans import job as allowed


def validate_definitions(
    jobs: DataFrame, database_types: Sequence[str] = allowed.SERVER_TYPES
) -> DataFrame:
    """Return one row per `job_name` and failed check (`problem`). Nulls and empty strings both count as unset."""

    def is_unset(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == "")

    def is_unsupported(name: str, choices: Sequence[str]) -> Column:
        return ~F.col(name).isin("", *choices)

    def has_invalid_chars(name: str, extra_chars: str = "") -> Column:
        return F.col(name).rlike(f"[^{allowed.NAME_CHARACTERS}.{extra_chars}]")

    def has_invalid_type(side: str) -> Column:
        return is_unset(f"{side}_type") | is_unsupported(
            f"{side}_type", (*allowed.FILE_TYPES, *database_types)
        )

    def is_location_missing(side: str, missing_table: Column) -> Column:
        storage_type = F.col(f"{side}_type")
        missing_path = storage_type.isin(*allowed.FILE_TYPES) & is_unset(f"{side}_path")
        return missing_path | (
            storage_type.isin(*database_types)
            & (is_unset(f"{side}_conn") | missing_table)
        )

    checks = {
        "source_type": has_invalid_type("source"),
        "target_type": has_invalid_type("target"),
        "source_location": is_location_missing(
            "source", is_unset("source_object") & is_unset("source_query")
        ),
        "target_location": is_location_missing("target", is_unset("target_table")),
        "identifier": has_invalid_chars("source_object")
        | has_invalid_chars("target_table")
        | has_invalid_chars("unique_key", extra_chars=","),
        "write_mode": is_unsupported("write_mode", allowed.WRITE_MODES),
        "unique_key": (F.col("write_mode") == "upsert") & is_unset("unique_key"),
        "policy": any_of(
            is_unsupported(name, allowed.SCHEMA_POLICIES)
            for name in ("schema_evolution", "run_evolution")
        ),
        "sample_rows": ~F.col("sample_rows").between(
            allowed.MIN_PREVIEW_ROWS, allowed.MAX_PREVIEW_ROWS
        ),
    }
    violations = F.array(
        *[F.when(condition, problem) for problem, condition in checks.items()]
    )
    return jobs.select("job_name", F.explode(violations).alias("problem")).where(
        F.col("problem").isNotNull()
    )


def find_write_conflicts(
    jobs: DataFrame, database_types: Sequence[str] = allowed.SERVER_TYPES
) -> DataFrame:
    """Return targets written by multiple jobs, each with the first applicable `conflict`, or null if there is none.

    `overwritten`: one job overwrites what the others load. `different_keys`: upserts use different
    keys. `appended_and_upserted`: appends can duplicate the keys that upserts keep unique.
    """
    target_type = F.col("target_type")
    is_file = target_type.isin(*allowed.FILE_TYPES)
    is_table = target_type.isin(*database_types) & (F.col("target_conn") != "")
    name = F.when(is_file, F.col("target_path")).when(is_table, F.col("target_table"))
    mode = F.coalesce(
        F.nullif("write_mode", F.lit("")), F.lit(allowed.DEFAULT_WRITE_MODE)
    )
    upsert_key = F.when(
        mode == "upsert", F.sort_array(F.split(F.nullif("unique_key", F.lit("")), ","))
    )
    conflict = case_when(
        [
            (F.bool_or(mode == "overwrite"), "overwritten"),
            (F.min(upsert_key) != F.max(upsert_key), "different_keys"),
            (
                F.bool_or(mode == "append") & F.bool_or(mode == "upsert"),
                "appended_and_upserted",
            ),
        ]
    )
    return (
        jobs.where(name != "")
        .groupBy(
            F.when(is_table, F.col("target_conn")).alias("target_conn"),
            name.alias("target_name"),
        )
        .agg(F.count("*").alias("writers"), conflict.alias("conflict"))
        .where(F.col("writers") > 1)
    )
