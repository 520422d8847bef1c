"""Read CSV files into one DataFrame. To also load the valid records of malformed files, see `plans.csv_intake`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideload.commits import settled
from tideload.errors import SchemaMismatch, SourceMissing
from tideload.folders import FolderLayout
from tideload.frames import create_local_df
from tideload.functions import csv
from tideload.operators.csv_tables import CsvRules, CsvTable
from tideload.plans.job import Source
from tideload.sources.hints import ReadHints
from tideload.sources.lines import read_csv_records
from tideload.storage import Location, spark_uri

log = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession, source: Source, hints: ReadHints = ReadHints()
) -> DataFrame:
    """Read a CSV source, inferring any unspecified column types and per-file delimiter and header from all records.

    The same parsing rules apply to files of any size: a record ends at LF, CRLF or CR outside quotes, whitespace is
    preserved, empty lines are skipped, and an empty field is null unless it is quoted.
    """
    path = spark_uri(source.path)
    declared_schema = StructType.fromDDL(source.schema) if source.schema else None
    delimiters = (
        (source.delimiter,) if source.delimiter else tuple(csv.DELIMITERS.values())
    )
    with settled(root := Location.of(spark, path)):
        partitions_df = _parse_partition_values(
            spark, path, FolderLayout.around(root), declared_schema
        )
        records_df = read_csv_records(
            spark, path, delimiters=delimiters, multiline=source.multiline
        )

    known_schema = declared_schema or hints.stored or StructType()
    data_schema = StructType(
        [
            field
            for field in known_schema
            if field.name not in partitions_df.schema["folders"].dataType.names
        ]
    )
    rules = CsvRules(
        delimiters,
        source.header,
        source.strict_quotes,
        data_schema,
        bool(declared_schema),
        hints.keep_types,
    )
    table = CsvTable(_split_on_carriage_returns(records_df, delimiters), rules)
    for uri, reason in table.bad_files.toLocalIterator():
        file_name = Location.decoded(uri)
        if source.bad_files == "fail":
            raise SchemaMismatch(f"{file_name} cannot be loaded: {reason}")
        log.warning("Rejected %s: %s", file_name, reason)
        hints.on_bad_file(file_name, reason)
    if table.layout:
        return table.rows(partitions_df)
    if not known_schema:
        raise SourceMissing(f"No csv records at {path}")
    return create_local_df(spark, [], known_schema)


def _split_on_carriage_returns(
    records_df: DataFrame, delimiters: tuple[str, ...]
) -> DataFrame:
    """Split records on unquoted carriage returns, removing byte-order marks and empty records."""
    text = F.ltrim(
        F.col("raw_text"), F.when(F.col("record_no") == 1, "\ufeff").otherwise("")
    )
    field_regex = csv.LENIENT.field_pattern(*delimiters)
    sep_regex = csv.any_of_pattern(delimiters)
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?:(?:{field_regex}){sep_regex})*+(?:{field_regex})?[^\r]*+"), 0
    )
    parts = F.posexplode(
        F.when(text.contains("\r"), matches).otherwise(F.array(text))
    ).alias("part", "raw_text")
    return (
        records_df.select("file_name", "record_no", parts)
        .where(F.col("raw_text") != "")
        .select(
            "file_name",
            (F.shiftleft("record_no", 30) + F.col("part")).alias("record_no"),
            "raw_text",
        )
    )


def _parse_partition_values(
    spark: SparkSession,
    path: str,
    folder_layout: FolderLayout | None,
    declared_schema: StructType | None,
) -> DataFrame:
    """Return each `file_name` with its `column=value` partition values in a `folders` struct. No file is opened."""
    listing_df = spark.read.format("binaryFile").load(path)
    partition_cols = listing_df.columns[4:]
    if partition_cols and (
        known_schema := folder_layout.layout if folder_layout else declared_schema
    ):
        partition_fields = {
            field.name: field for field in known_schema if field.name in partition_cols
        }
        listing_fields = [
            partition_fields.get(field.name, field) for field in listing_df.schema
        ]
        listing_df = (
            spark.read.format("binaryFile")
            .schema(StructType(listing_fields))
            .load(path)
        )
        listing_df = folder_layout.decoded(listing_df) if folder_layout else listing_df
    return listing_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.struct(*partition_cols).alias("folders"),
    )
