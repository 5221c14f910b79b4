"""Split JSON into the data that conforms to a schema and the data that does not.

Types are not coerced: "1.5" is not a valid double, and 2.7 and true are not valid bigints. A string
column accepts any value, storing non-strings as compact JSON with the original number formatting.
Keys are case-sensitive, and JSON nulls are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from gustlake.functions.evaluation import let
from gustlake.functions.json_text import (
    as_json,
    try_parse,
    elements,
    get_exact_value,
    quote_json_string,
    parse_members,
    parse_exactly,
)

# String representations of the doubles that cannot be written as JSON numbers.
NON_FINITE = ("NaN", "Infinity", "-Infinity")

# Matches string column values in which `from_json` may have reformatted a number.
_REFORMATTED_PATTERN = r'\A(["\[{]|-?\d++\.\d|0\z)'


def build_exact_parse_steps(text: Column, schema: StructType) -> dict[str, Column]:
    """Build `project_and_unpack` steps that set `exact` only if a direct parse is accurate."""
    parsed = F.col("plain")
    mismatch_checks = (
        _may_differ_from_source(parsed.getField(field.name), field, text)
        for field in schema
    )
    return {
        "attempt": try_parse(text, schema),
        "plain": get_exact_value(F.col("attempt"), text),
        "exact": F.when(
            ~reduce(or_, mismatch_checks, F.lit(False)).eqNullSafe(True), parsed
        ),
    }


def is_lossless_parse(text: Column, parsed: Column, schema: StructType) -> Column:
    """Conservatively check that `parsed`, the exact value of `text`, retains all of its data.

    This fast path lets nearly all records skip splitting. Unless whitespace precedes a colon, every
    key ends in a quote and a colon. If the text has no more such sequences than the result has
    values, there are no unknown or duplicate keys.
    """
    key_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit('":'), F.lit(":"))
    )
    has_space_before_colon = reduce(
        or_, [text.contains(f"{space}:") for space in " \t\r\n"]
    )
    return (
        F.isnotnull(parsed)
        & (_count_values(parsed, schema) == key_count)
        & ~has_space_before_colon
    )


def split_members(members: Column, schema: StructType) -> Column:
    """Split an object's members into two JSON objects, `fitting` and `rest`.

    `fitting` parses under `schema` without error. `rest` holds values with mismatched types or
    unknown keys, preserving their nesting, and is null if there are none.
    """
    parts = F.transform(
        members,
        lambda member: F.struct(
            F.concat(quote_json_string(member["key"]), F.lit(":")).alias("label"),
            split_member(member, schema).alias("value"),
        ),
    )

    def build_objects(parts: Column) -> Column:
        def join_members(field_name: str) -> Column:
            pairs = F.transform(
                parts, lambda part: F.concat(part["label"], part["value"][field_name])
            )
            return F.array_join(pairs, ",")

        nonconforming = join_members("rest")
        return _build_split_struct(
            _wrap_in_brackets(join_members("fitting"), "{}"),
            F.when(nonconforming != "", _wrap_in_brackets(nonconforming, "{}")),
        )

    return let(parts, build_objects)


def parse_conforming_fields(conforming: Column, schema: StructType) -> Column:
    """Parse a `fitting` object, treating `_corrupt_record` as an ordinary key."""
    corrupt_record_column = "_" + max(schema.names, key=len)
    return F.from_json(
        conforming, schema, {"columnNameOfCorruptRecord": corrupt_record_column}
    )


def split_member(member: Column, schema: StructType) -> Column:
    """Split one member's value into `fitting` and `rest`, each JSON text or null."""
    names_by_type = defaultdict(list)
    for field in schema:
        names_by_type[field.dataType].append(field.name)
    key, json = member["key"], as_json(member)
    type_branches = [
        F.when(key.isin(names), _split_value(member, json, data_type))
        for data_type, names in names_by_type.items()
    ]
    return F.coalesce(*type_branches, _build_split_struct(None, json))


def _may_differ_from_source(value: Column, field: StructField, text: Column) -> Column:
    """Check whether parsing may have changed the formatting of a top-level value.

    A single malformed number widens its column to string, so every record then has a number in a
    string column. Such a value is known to be unchanged if the text has no escapes and contains the
    key exactly once, with the same literal.
    """
    may_be_reformatted = _may_be_reformatted(value, field.dataType)
    if not (
        isinstance(field.dataType, StringType)
        and re.fullmatch(r"\w+", field.name, re.ASCII)
    ):
        return may_be_reformatted
    source_literals = F.regexp_extract_all(
        text, F.lit(rf'"{field.name}"\s*+:\s*+([^",}}\s]*+)')
    )
    return may_be_reformatted & (
        text.contains("\\") | (source_literals != F.array(value))
    )


def _may_be_reformatted(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_checks = (
            _may_be_reformatted(value.getField(field.name), field.dataType)
            for field in data_type
        )
        return reduce(or_, field_checks, F.lit(False))
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _may_be_reformatted(element, data_type.elementType)
        )
    return (
        value.rlike(_REFORMATTED_PATTERN)
        if isinstance(data_type, StringType)
        else F.lit(False)
    )


def _count_values(parsed: Column, schema: StructType) -> Column:
    def iter_non_null_markers(
        struct: Column, struct_type: StructType
    ) -> Iterator[Column]:
        for field in struct_type:
            value = struct.getField(field.name)
            yield F.when(F.isnotnull(value), "x")
            if isinstance(field.dataType, StructType):
                yield from iter_non_null_markers(value, field.dataType)

    return F.length(F.concat_ws("", *iter_non_null_markers(parsed, schema)))


def _split_value(value: Column, json: Column, data_type: DataType) -> Column:
    """Like `split_member`, but return null if no part of the value conforms to `data_type`."""
    kind, text = value["kind"], value["text"]
    if isinstance(data_type, StringType):
        return _build_split_struct(
            F.when(F.isnotnull(text), quote_json_string(text)), None
        )
    if isinstance(data_type, StructType):
        return F.when(kind == "object", split_members(parse_members(text), data_type))
    if isinstance(data_type, ArrayType):
        return F.when(kind == "array", _split_array(text, data_type.elementType))
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(
            (kind == "number") | text.isin(*NON_FINITE), _build_split_struct(json, None)
        )
    return F.when(
        F.isnotnull(parse_exactly(json, data_type)), _build_split_struct(json, None)
    )


def _split_array(text: Column, element_type: DataType) -> Column:
    """Null out nonconforming elements. `rest` then holds the whole array to preserve positions."""

    def split_element(element: Column) -> Column:
        json = as_json(element)
        return F.coalesce(
            _split_value(element, json, element_type), _build_split_struct(None, json)
        )

    return let(
        F.transform(elements(text), split_element),
        lambda parts: _build_split_struct(
            _wrap_in_brackets(F.array_join(parts["fitting"], ",", "null"), "[]"),
            F.when(F.exists(parts["rest"], F.isnotnull), text),
        ),
    )


def _build_split_struct(
    conforming: Column | None, nonconforming: Column | None
) -> Column:
    conforming, nonconforming = (
        F.expr("string(NULL)") if json is None else json
        for json in (conforming, nonconforming)
    )
    return F.named_struct(F.lit("fitting"), conforming, F.lit("rest"), nonconforming)


def _wrap_in_brackets(body: Column, brackets: str) -> Column:
    return F.concat(F.lit(brackets[0]), body, F.lit(brackets[1]))
