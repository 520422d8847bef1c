"""Schema and partition metadata stored alongside a target's data, so that its columns round-trip correctly.

Partition folder names are untyped and cannot distinguish an empty string from null.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tideload.functions.columns import column
from tideload.functions.text import full_match
from tideload.storage import Location

LAYOUT_FILE = "_layout.json"

# Suffix appended to partition values that would be read back as null, and to values that already look escaped.
_ESCAPE_SUFFIX = "__EMPTY__"
_NULL_LIKE_PARTITION_PATTERN = f"(?:__HIVE_DEFAULT_PARTITION__)?(?:{_ESCAPE_SUFFIX})*"


@dataclass(frozen=True)
class FolderLayout:
    """Target schema and partitioning. `calendar_column` is the source of any `year`, `month` and `day` partitions."""

    layout: StructType
    folder_columns: tuple[str, ...]
    calendar_column: str | None = None

    @classmethod
    def of(cls, folder: Location) -> FolderLayout | None:
        """Load a target's layout, or return None if the folder has no layout file."""
        if not (folder / LAYOUT_FILE).exists():
            return None
        metadata = json.loads((folder / LAYOUT_FILE).read_bytes())
        return cls(
            StructType.fromJson(metadata["layout"]),
            tuple(metadata["folders"]),
            metadata.get("calendar"),
        )

    @classmethod
    def around(cls, location: Location) -> FolderLayout | None:
        """Load the layout of a target or one of its `column=value` partitions, omitting columns fixed by the path."""
        if (layout := cls.of(location)) or "=" not in location.name:
            return layout
        parent = cls.around(location.parent)
        if not (parent and parent.folder_columns):
            return None
        partition_col, *remaining_cols = parent.folder_columns
        return cls(
            StructType(
                [
                    field
                    for field in parent.layout
                    if field.name.lower() != partition_col.lower()
                ]
            ),
            tuple(remaining_cols),
        )

    def write_to(self, folder: Location) -> None:
        metadata = {
            "layout": self.layout.jsonValue(),
            "folders": self.folder_columns,
            "calendar": self.calendar_column,
        }
        (folder / LAYOUT_FILE).write_bytes(json.dumps(metadata).encode())

    @property
    def text_folders(self) -> list[str]:
        partition_cols = {name.lower() for name in self.folder_columns}
        return [
            field.name
            for field in self.layout
            if field.name.lower() in partition_cols and field.dataType == StringType()
        ]

    def decoded(self, df: DataFrame) -> DataFrame:
        """Reverse `escape_partition_value` on the string partition columns of a DataFrame read from the folder."""

        def unescape(value: Column) -> Column:
            is_escaped = full_match(
                value, _NULL_LIKE_PARTITION_PATTERN + _ESCAPE_SUFFIX
            )
            return F.when(
                is_escaped, F.left(value, F.length(value) - len(_ESCAPE_SUFFIX))
            ).otherwise(value)

        return df.withColumns(
            {name: unescape(column(name)) for name in self.text_folders}
        )


def escape_partition_value(value: Column) -> Column:
    return F.when(
        full_match(value, _NULL_LIKE_PARTITION_PATTERN),
        F.concat(value, F.lit(_ESCAPE_SUFFIX)),
    ).otherwise(value)
