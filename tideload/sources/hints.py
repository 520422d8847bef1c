"""Per-run hints passed to a reader in addition to the source's settings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tideload.operators.watermarks import Watermark


@dataclass(frozen=True)
class ReadHints:
    """Optional hints for reading a source.

    Attributes:
        since, up_to: Incremental key bounds. The caller drops rows whose key is below `since` minus the lookback or
            above `up_to`, as well as null keys when `since` is set. A reader may skip those rows.
        stored: The target's schema. Untyped files use its column types where their values are compatible.
        keep_types: Require values to be compatible with the `stored` types.
        on_bad_file: Called with the file name and reason for each file skipped under the source's `bad_files` setting.
    """

    since: Watermark | None = None
    up_to: str | None = None
    stored: StructType | None = None
    keep_types: bool = False
    on_bad_file: Callable[[str, str], None] = lambda file_name, reason: None
