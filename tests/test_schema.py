"""Tests for schema comparison and merging."""

import pytest
from pyspark.sql.types import DataType

from tideload import SchemaMismatch
from tideload.operators.schema import (
    conform_to_schema,
    enforce_policy,
    merge_schemas,
    wider_type,
)

pytestmark = pytest.mark.usefixtures("spark")
ddl = DataType.fromDDL


@pytest.mark.parametrize(
    "one, other, wider",
    [
        ("int", "bigint", "bigint"),
        ("int", "double", "double"),
        ("float", "double", "double"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("decimal(5,2)", "decimal(6,1)", "decimal(7,2)"),
        ("bigint", "decimal(38,0)", "decimal(38,0)"),
        ("void", "string", "string"),
        ("array<int>", "array<bigint>", "array<bigint>"),
        (
            "struct<a:int,b:double>",
            "struct<a:bigint,b:float>",
            "struct<a:bigint,b:double>",
        ),
        ("bigint", "double", None),
        ("int", "string", None),
        ("decimal(38,0)", "decimal(3,2)", None),
        ("array<int>", "array<string>", None),
    ],
)
def test_type_widening_is_lossless(one, other, wider):
    expected = wider and ddl(wider)
    assert (
        wider_type(ddl(one), ddl(other)) == wider_type(ddl(other), ddl(one)) == expected
    )


def test_new_columns_are_appended_in_source_order():
    plan = merge_schemas(
        ddl("id int, gone string, n bigint"), ddl("z string, N int, ID bigint, a date")
    )
    assert plan.layout == ddl("id bigint, gone string, n bigint, z string, a date")
    assert [field.name for field in plan.added] == ["z", "a"]
    assert [field.name for field in plan.widened] == ["id"]


@pytest.mark.parametrize("policy", ["fail", "ignore"])
def test_schema_changes_require_evolve_policy(policy):
    enforce_policy(
        merge_schemas(ddl("id bigint, other int"), ddl("id int")), policy, "t"
    )
    with pytest.raises(
        SchemaMismatch,
        match="lacks column 'a', lacks column 'b', needs type bigint for 'id'",
    ):
        enforce_policy(
            merge_schemas(ddl("id int"), ddl("id bigint, a int, b int")), policy, "t"
        )


def test_incompatible_types_and_duplicate_column_names_are_rejected():
    with pytest.raises(SchemaMismatch, match="stored as int and arrives as string"):
        merge_schemas(ddl("id int"), ddl("id string"))
    with pytest.raises(SchemaMismatch, match="more than case"):
        merge_schemas(ddl("id int"), ddl("id int, ID int"))


def test_conform_to_schema_matches_columns_by_name(spark):
    schema = ddl("`a.b` bigint, missing date, `c d` string")
    df = conform_to_schema(spark.sql("SELECT 'x' AS `C D`, 1 AS `a.b`"), schema)
    assert df.dtypes == [("a.b", "bigint"), ("missing", "date"), ("c d", "string")]
    assert tuple(df.first()) == (1, None, "x")
