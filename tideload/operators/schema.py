"""Compare source and target schemas, and conform DataFrames to a schema.

Columns are matched by name regardless of order and, as elsewhere in Spark, case-insensitively.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tideload.errors import InvalidJob, SchemaMismatch
from tideload.functions.columns import column

# Each type can be widened without loss to any later type in its chain.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 20}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


@dataclass(frozen=True)
class SchemaPlan:
    """A target's schema before (`stored`) and after (`layout`) a write. `stored` is None if no existing rows remain."""

    stored: StructType | None
    layout: StructType
    added: tuple[StructField, ...] = ()
    widened: tuple[StructField, ...] = ()

    @property
    def changes_layout(self) -> bool:
        return bool(self.added or self.widened)


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return the schema's fields keyed by lowercase name."""
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise SchemaMismatch(
            f"Column names must differ in more than case: {schema.names}"
        )
    return fields


def get_field(schema: StructType, name: str, role: str = "column") -> StructField:
    """Look up a field by case-insensitive name. `role` describes the column in the error message."""
    field = fields_by_name(schema).get(name.lower())
    if field is None:
        raise InvalidJob(f"The {role} {name!r} is not among the columns {schema.names}")
    return field


def normalize_schema(fields: Iterable[StructField]) -> StructType:
    """Strip metadata and make all fields nullable, including nested ones."""
    return StructType(
        [StructField(field.name, _normalize_type(field.dataType)) for field in fields]
    )


def _normalize_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return normalize_schema(data_type)
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            _normalize_type(data_type.keyType), _normalize_type(data_type.valueType)
        )
    return data_type


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, _NESTED_TYPES)


def is_orderable(data_type: DataType) -> bool:
    """Whether Spark can compare values of the type; it cannot compare maps or variants."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not is_nested(data_type)


def wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return a common type that both types widen to without loss, or None if there is none."""
    left, right = _normalize_type(left), _normalize_type(right)
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    for chain in _WIDENING_CHAINS:
        if left in chain and right in chain:
            return max(left, right, key=chain.index)
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        element_type = wider_type(left.elementType, right.elementType)
        return None if element_type is None else ArrayType(element_type)
    if (
        isinstance(left, StructType)
        and isinstance(right, StructType)
        and left.names == right.names
    ):
        types = [
            wider_type(left_field.dataType, right_field.dataType)
            for left_field, right_field in zip(left, right)
        ]
        return (
            None
            if None in types
            else StructType(list(map(StructField, left.names, types)))
        )
    return _wider_decimal(left, right)


def _wider_decimal(*types: DataType) -> DecimalType | None:
    if not all(
        isinstance(data_type, (DecimalType, IntegralType)) for data_type in types
    ):
        return None
    decimals = [
        DecimalType(_INTEGER_DIGITS[dtype], 0) if dtype in _INTEGER_DIGITS else dtype
        for dtype in types
    ]
    scale = max(decimal.scale for decimal in decimals)
    precision = scale + max(decimal.precision - decimal.scale for decimal in decimals)
    return DecimalType(precision, scale) if precision <= 38 else None


def merge_schemas(
    stored: StructType, incoming: StructType, keep_types: bool = False
) -> SchemaPlan:
    """Return a plan that appends new columns to the stored schema and, unless `keep_types`, widens types as needed."""
    stored = normalize_schema(stored)
    incoming_fields = fields_by_name(normalize_schema(incoming))
    merged_fields = []
    for key, field in fields_by_name(stored).items():
        incoming_type = incoming_fields.pop(key, field).dataType
        data_type = (
            field.dataType if keep_types else wider_type(field.dataType, incoming_type)
        )
        if data_type is None:
            raise SchemaMismatch(
                f"Column {field.name!r} is stored as {field.dataType.simpleString()} and arrives as "
                f"{incoming_type.simpleString()}; no type holds both without loss. Cast it in the source, or set keep_types"
            )
        merged_fields.append(StructField(field.name, data_type))
    added = tuple(incoming_fields.values())
    widened = tuple(new for old, new in zip(stored, merged_fields) if old != new)
    return SchemaPlan(stored, StructType([*merged_fields, *added]), added, widened)


def find_new_columns(
    stored: StructType, incoming: StructType
) -> tuple[StructField, ...]:
    """Return the incoming fields that are missing from the stored schema."""
    stored_fields = fields_by_name(stored)
    return tuple(
        field
        for key, field in fields_by_name(incoming).items()
        if key not in stored_fields
    )


def enforce_policy(plan: SchemaPlan, policy: str, target: str) -> None:
    """Raise `SchemaMismatch` if the plan changes the schema and the policy is not `evolve`."""
    if policy == "evolve" or not plan.changes_layout:
        return
    violations = [f"lacks column {field.name!r}" for field in plan.added]
    violations += [
        f"needs type {field.dataType.simpleString()} for {field.name!r}"
        for field in plan.widened
    ]
    hint = "" if policy == "fail" else "; set it to 'evolve' to change the target"
    raise SchemaMismatch(
        f"Target {target} {', '.join(violations)}. schema_evolution is {policy!r}{hint}"
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Match the column order, name casing and types of `target_schema`, filling missing columns with null."""
    if normalize_schema(df.schema) == target_schema:
        return df
    df_fields = fields_by_name(df.schema)
    return df.select(
        *[
            (column(df_fields[key].name) if key in df_fields else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for key, field in fields_by_name(target_schema).items()
        ]
    )
