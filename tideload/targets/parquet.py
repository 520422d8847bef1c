"""Parquet targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from tideload.frames import to_arrow_table, to_parquet_bytes
from tideload.operators.schema import SchemaPlan
from tideload.operators.watermarks import Watermark, filter_at_least
from tideload.plans.job import Source
from tideload.sources.hints import ReadHints
from tideload.sources.parquet import read_parquet
from tideload.storage import Location, escape_glob
from tideload.targets.folder import FolderTarget

# The summary file Spark reads a directory's schema from when present, and the metadata key that holds the schema.
SUMMARY_FILE = "_common_metadata"
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


class ParquetFolder(FolderTarget):
    """Parquet target. Adding columns needs no rewrite; widening a type rewrites all files to keep types consistent."""

    holds_nested_columns = True

    def read_from(self, col_name: str, watermark: Watermark) -> DataFrame:
        source = Source(
            "parquet", escape_glob(self.folder.uri), incremental_key=col_name
        )
        return filter_at_least(
            read_parquet(self.spark, source, ReadHints(since=watermark)),
            col_name,
            watermark.value,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").option("compression", self.target.compression)

    def _read_foreign(self) -> DataFrame:
        return (
            self._reader()
            .option("mergeSchema", True)
            .load(escape_glob(self.folder.uri))
        )

    def _files_stay_valid(self, plan: SchemaPlan) -> bool:
        return not plan.widened

    def _describe(
        self, staging_dir: Location, schema: StructType, files_tell: bool
    ) -> list[str]:
        metadata_files = super()._describe(staging_dir, schema, files_tell)
        if files_tell:
            return metadata_files
        partition_cols = {name.lower() for name in self.target.folder_columns}
        data_schema = StructType(
            [field for field in schema if field.name.lower() not in partition_cols]
        )
        summary = to_arrow_table([], data_schema).replace_schema_metadata(
            {_SPARK_SCHEMA_KEY: data_schema.json()}
        )
        (staging_dir / SUMMARY_FILE).write_bytes(to_parquet_bytes(summary))
        return [*metadata_files, SUMMARY_FILE]
