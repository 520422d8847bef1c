"""CSV targets: UTF-8, comma-delimited, with a header in each file and RFC 4180 quoting."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideload.functions.columns import column
from tideload.operators.schema import SchemaPlan
from tideload.plans.job import Source
from tideload.sources.csv import read_csv
from tideload.storage import escape_glob
from tideload.targets.folder import FolderTarget

# Spark's defaults would escape with backslashes, trim whitespace and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
}


class CsvFolder(FolderTarget):
    """A CSV target. Nulls are unquoted empty fields, empty strings are quoted, and schema changes rewrite all files."""

    def _reader(self) -> DataFrameReader:
        # Unquoted empty fields are null regardless of `nullValue`; its empty default would also read "" as null.
        return self.spark.read.format("csv").options(
            nullValue=uuid.uuid4().hex, **_READ_OPTIONS
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = {name.lower() for name in self.target.folder_columns}
        data_cols = [name for name in df.columns if name.lower() not in partition_cols]
        if len(data_cols) == 1:
            error_expr = F.raise_error(
                "A null in the only column would be a blank line, which CSV readers skip"
            )
            df = df.withColumn(
                data_cols[0], F.coalesce(column(data_cols[0]), error_expr)
            )
        return df.write.format("csv").options(**_WRITE_OPTIONS)

    def _read_foreign(self, schema: StructType | None = None) -> DataFrame:
        return read_csv(
            self.spark,
            Source(
                "csv", escape_glob(self.folder.uri), schema=schema and schema.toDDL()
            ),
        )

    def _scan(self, schema: StructType, files: Collection[str] = ()) -> DataFrame:
        return (
            super()._scan(schema, files)
            if self._is_described()
            else self._read_foreign(schema)
        )

    def _files_stay_valid(self, plan: SchemaPlan) -> bool:
        return self._is_described() and not plan.changes_layout
