"""Mergeable HLL and KLL sketches, with accuracy settings shared by all profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Coalescing to this many tasks limits the number of partial sketches that the final task has to merge.
MAX_TASKS = 20_000

# HyperLogLog with 2^14 registers has a standard error of 0.8%. KLL with k = 1024 keeps the rank error within 0.3%.
_HLL_BITS = 14
_KLL_SIZE = 1024


def value_hash(value: Column) -> Column:
    """Hash non-null values for `hash_sketch`, so that it can count any data type as well as empty strings."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def hash_sketch(hashed: Column) -> Column:
    """Aggregate hashes into an HLL sketch for estimating their distinct count."""
    return F.hll_sketch_agg(hashed, _HLL_BITS)


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch for estimating their distinct count."""
    return hash_sketch(value_hash(value))


def quantile_sketch(value: Column) -> Column:
    """Aggregate numeric values into a KLL sketch for use with `quartiles`."""
    return F.kll_sketch_agg_double(value.cast("double"), _KLL_SIZE)


def merge_quantile_sketches(sketch: Column) -> Column:
    """Merge a column of KLL sketches into a single sketch."""
    return F.kll_merge_agg_double(sketch, _KLL_SIZE)


def quartiles(sketch: Column) -> dict[str, Column]:
    """Return the approximate quartiles, keyed by name. Each is null if the sketch is empty."""
    has_values = F.kll_sketch_get_n_double(sketch) > 0
    return {
        name: F.when(has_values, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))
        for name, rank in QUARTILES.items()
    }
