"""Pure-Python reference implementation of the JSON parsing rules, used to verify the Spark one."""

from __future__ import annotations

import json
from collections import Counter
from typing import NamedTuple

from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Hypothesis strategies for lists of serialized JSON objects, some of them truncated.
KEYS = st.sampled_from(["id", "x", "y", "on", "box", "ys", "X", "z", 'q": \\', ""])
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["NaN", "-Infinity", "1.5", "true"]),
    st.text(' "\\:,{}[]aü\n', max_size=6),
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(KEYS, children),
    max_leaves=4,
)
OBJECTS = st.dictionaries(KEYS, VALUES, min_size=1, max_size=4).map(json.dumps)
TEXTS = st.lists(
    OBJECTS | OBJECTS.map(lambda text: text[:-1]), min_size=40, unique=True
)


class JsonText(NamedTuple):
    """Matcher for any JSON serialization of `value`."""

    value: object


def is_same(found: object, wanted: object) -> bool:
    """Compare values strictly: 1 differs from 1.0, 0.0 differs from -0.0, and NaN equals NaN."""
    if isinstance(wanted, JsonText):
        return isinstance(found, str) and is_same(json.loads(found), wanted.value)
    if isinstance(wanted, dict) and isinstance(found, dict):
        return found.keys() == wanted.keys() and all(
            is_same(found[k], wanted[k]) for k in wanted
        )
    if isinstance(wanted, list) and isinstance(found, list):
        return len(found) == len(wanted) and all(map(is_same, found, wanted))
    return repr(found) == repr(wanted)


def parse_json_object(text: str, allow_repeats: bool = False) -> dict | None:
    """Parse `text` as a single JSON object, returning None if it is not one."""

    def reject(_value: object) -> None:
        raise ValueError

    def build_object(pairs: list[tuple]) -> dict:
        return (
            dict(pairs)
            if allow_repeats or len(dict(pairs)) == len(pairs)
            else reject(pairs)
        )

    try:
        value = json.loads(text, object_pairs_hook=build_object, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def split(value: object, data_type: DataType | None) -> tuple[object, object]:
    """Split `value` into the part that conforms to `data_type` and the rescued data."""
    if value is None or data_type is None:
        return None, value
    if isinstance(data_type, StringType):
        return (value if isinstance(value, str) else JsonText(value)), None
    if isinstance(data_type, StructType) and isinstance(value, dict):
        field_types = {field.name: field.dataType for field in data_type}
        parts = {
            key: split(value.get(key), field_types.get(key))
            for key in {**field_types, **value}
        }
        rescued_fields = {
            key: rescued for key, (_, rescued) in parts.items() if rescued is not None
        }
        return {key: parts[key][0] for key in field_types}, rescued_fields or None
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        parts = [split(element, data_type.elementType) for element in value]
        has_mismatch = any(rescued is not None for _, rescued in parts)
        return [parsed for parsed, _ in parts], value if has_mismatch else None
    if isinstance(data_type, DoubleType):
        is_numeric = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return (float(value), None) if is_numeric else (None, value)
    return (value, None) if infer_type([value]) == data_type else (None, value)


def infer_type(values: list) -> DataType:
    values = [value for value in values if value is not None]
    value_types = {type(value) for value in values}
    if value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return LongType()
    if value_types and value_types <= {int, float}:
        return DoubleType()
    if value_types == {bool}:
        return BooleanType()
    if value_types == {list}:
        return ArrayType(infer_type([element for value in values for element in value]))
    if value_types == {dict}:
        key_counts = Counter(
            key for value in values for key in value if value[key] is not None
        )
        keys_by_priority_asc = sorted(
            key_counts, key=lambda key: (-key_counts[key], key), reverse=True
        )
        keys = sorted({key.lower(): key for key in keys_by_priority_asc}.values())
        fields = [
            StructField(key, infer_type([value.get(key) for value in values]))
            for key in keys
        ]
        return StructType(fields) if fields else StringType()
    return StringType()
