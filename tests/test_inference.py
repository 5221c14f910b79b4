"""Tests for schema inference and the stored schema, using synthetic records."""

from __future__ import annotations
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustlake.functions.json_text import mask_values, shape
from tests.comparing import assert_rows
from tests.samples import make_df

TYPED_RECORDS = [
    '{"whole":1,"mixed":1,"even":3000.0,"huge":1,"power":1e2,"flag":true,"any":1,"void":null}',
    '{"whole":-9223372036854775808,"mixed":2.5,"huge":9223372036854775808,"any":"one"}',
    '{"box":{"b":1,"a":{"deep":[[1],[2.5]]}},"list":[],"items":[{"n":1},{"m":"x"},null]}',
    '{"box":{"b":1.5,"B":"rarer"},"empty":{}}',
    '{"Tie":1,"tie":1,"Rare":1,"rare":"x"}',
    '{"rare":"y"}',
    '{"rare":"y"} {"trailing":1}',
    '{"sealed":2}',
    '{"sealed":1},"end":0} junk',
    '{"repeated":1,"repeated":2}',
    '[{"in_array":1}]',
    '{"cut":',
]


def make_records_df(spark, texts):
    return make_df(spark, "record string", [(text,) for text in texts])


def test_stored_schema_evolution_only_adds_columns(namespace):
    store = namespace.stored_schema("bronze")
    assert store.load() is None
    assert store.extend(StructType.fromDDL("a bigint")) == ["a"]
    assert store.extend(StructType.fromDDL("A string")) == []
    assert store.extend(StructType.fromDDL("b double, a string")) == ["b"]

    reader = namespace.stored_schema("bronze")
    assert reader.versions() == [1, 2]
    assert reader.load().simpleString() == "struct<a:bigint,b:double>"
    assert reader.load(1).names == ["a"]


def test_mask_values_groups_simple_records_without_mixing_shapes(spark):
    simple_records = [
        f'{{"id": "T{number}", "x": {number}.5, "n": {number}}}' for number in range(50)
    ]
    values = [
        "1",
        "01",
        "1.",
        "1.0",
        "0.05",
        "1e2",
        "9" * 19,
        '""',
        '"\t"',
        '"\\x"',
        '"\\""',
    ]
    values += [
        "\x01",
        '\x01"',
        "\x01.",
        '[":", "a"]',
        '[":"b"a"]',
        '{"b":1}',
        '{"b":1,"b":1}',
    ]
    records_df = make_records_df(
        spark, simple_records + [f'{{"a":{value},"z":1}}' for value in values]
    )
    record_col = F.col("record")
    shape_count = F.count_distinct(F.nvl(shape(record_col), F.lit("broken")))
    groups_df = records_df.groupBy(mask_values(record_col)).agg(
        shape_count.alias("shapes"), F.count("*").alias("texts")
    )
    assert_rows(groups_df.agg(F.max("shapes"), F.max("texts")), [(1, 50)])
