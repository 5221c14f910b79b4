"""Strict parsing of JSON text whose schema is not known in advance.

A JSON value is represented as a struct of `kind` (null, string, number, boolean, object or array)
and `text`: the decoded content for strings, or the JSON text for other types. Object members also
have a `key`. Numbers keep their original formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from gustlake.functions.evaluation import let

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_UNESCAPED_QUOTE = r'(?<!\\)"'

# From the end of the previous match, captures the prefix and the next number outside a string.
_NEXT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)

# From the end of the previous match, matches a key with a simple string or short numeric value.
_NEXT_PLAIN_VALUE = (
    r'\G((?:[^"]*+"[^"\\]*+"){1,16}?: ?)'
    r'(?:(")[^"\\\x00-\x1f]{0,1000}+"|-?(?:0|[1-9]\d{0,14}+)(?:(\.)\d{1,15}+)?+(?=[,}]))'
)

# This character never appears unescaped in valid JSON.
_PLACEHOLDER = "\x01"

# Extracts `kind` and `text` from a value parsed as a string from `_add_type_markers` output.
_VALUE_SQL = f"""
    CASE substring(entry.value, 1, 1)
        WHEN ' ' THEN 'string' WHEN '#' THEN 'number' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        ELSE IF(entry.value IS NULL, 'null', 'boolean')
    END AS kind,
    CASE WHEN substring(entry.value, 1, 1) IN (' ', '#') THEN substring(entry.value, 2)
         WHEN instr(entry.value, '"') = 0 THEN entry.value
         ELSE regexp_replace(entry.value, r'(?<!\\\\)(?:"#([^"]*)"|(") )', '$1$2')
    END AS text
"""


def try_parse(text: Column, data_type: DataType, marked: bool = False) -> Column:
    """Parse `text`, adding type markers if `marked`. Read the result with `get_exact_value`.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    an object ending in the text's checksum, which input that closes the wrapper early cannot forge.
    """
    body = _add_type_markers(text) if marked else text
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"wrapped":['), body, F.lit(',null],"seal":'), checksum, F.lit("}")
    )
    schema = StructType().add("wrapped", ArrayType(data_type)).add("seal", "long")
    return F.from_json(wrapped, schema.add("error", "string"), _STRICT_PARSE_OPTIONS)


def get_exact_value(parse_result: Column, text: Column) -> Column:
    """Return the parsed value if `text` was one JSON value that converted cleanly, else null."""
    values = parse_result["wrapped"]
    is_valid = F.isnull(parse_result["error"]) & (
        parse_result["seal"] == F.xxhash64(text)
    )
    return F.when(
        is_valid & (F.size(values) == 2) & F.isnull(F.get(values, 1)), F.get(values, 0)
    )


def parse_exactly(text: Column, data_type: DataType, marked: bool = False) -> Column:
    """Combine `try_parse` and `get_exact_value`. Separate projections are faster due to codegen."""
    return let(
        try_parse(text, data_type, marked), lambda result: get_exact_value(result, text)
    )


def object_keys(text: Column) -> Column:
    """Return top-level keys, including duplicates, or null if `text` is not one JSON object."""
    return F.map_keys(parse_exactly(text, MapType(StringType(), StringType())))


def parse_members(text: Column) -> Column:
    """Return members in order, keeping duplicate keys, or null if `text` is not one JSON object."""
    entries = F.map_entries(
        parse_exactly(text, MapType(StringType(), StringType()), marked=True)
    )
    return _transform_entries(
        entries, f"struct(substring(entry.key, 2) AS key, {_VALUE_SQL})"
    )


def parse_members_keep_last(text: Column) -> Column:
    """Like `parse_members`, but keep only the last value for each duplicate key."""

    def deduplicate_keys(members: Column) -> Column:
        keys, count = members["key"], F.size(members)
        deduplicated = F.filter(
            members,
            lambda member, index: ~F.array_contains(
                F.slice(keys, index + 2, count), member["key"]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == count, members).otherwise(
            deduplicated
        )

    return let(parse_members(text), deduplicate_keys)


def parse_unique_members(text: Column) -> Column:
    """Like `parse_members`, but null if any object has duplicate keys, which VARIANT rejects."""
    return F.when(F.isnotnull(F.try_parse_json(text)), parse_members(text))


def elements(text: Column) -> Column:
    """Return array elements as members with null keys, or null if `text` is not a JSON array."""
    values = parse_exactly(text, ArrayType(StringType()), marked=True)
    entries = _transform_entries(values, "named_struct('value', entry)")
    return _transform_entries(entries, f"struct(string(NULL) AS key, {_VALUE_SQL})")


def shape(text: Column) -> Column:
    """Return a schema signature shared by JSON values with the same keys and value types.

    The value is parsed as the first of two members, with the second keyed by a hash of the text.
    This ensures that input with trailing content never shares a signature with input without it.
    """
    sentinel_key = F.concat(F.lit("end"), F.hex(F.xxhash64(text)))
    wrapped = F.concat(
        F.lit('{"value":'), text, F.lit(',"'), sentinel_key, F.lit('":0}')
    )
    schema_ddl = F.replace(
        F.schema_of_variant(F.try_parse_json(wrapped)), sentinel_key, F.lit(".")
    )
    return F.regexp_replace(schema_ddl, r" DECIMAL\(\d+,\d+\)", " DOUBLE")


def mask_values(text: Column) -> Column:
    """Replace simple values with placeholders that preserve only their types.

    Texts with the same masked form have the same `shape`, which is far more expensive to compute.
    """
    masked = F.regexp_replace(text, _NEXT_PLAIN_VALUE, f"$1{_PLACEHOLDER}$2$3")
    return F.when(~text.contains(_PLACEHOLDER), masked)


def quote_json_string(content: Column) -> Column:
    """Encode text as a quoted and escaped JSON string."""
    return F.btrim(F.to_json(F.array(content)), F.lit("[]"))


def as_json(value: Column) -> Column:
    """Serialize a value to JSON text, returning null for a JSON null."""
    text = value["text"]
    return F.when(value["kind"] == "string", quote_json_string(text)).otherwise(text)


def _add_type_markers(text: Column) -> Column:
    """Prefix each JSON string with a space and convert each number to a "#"-prefixed string.

    Without markers, "1.5" and 1.5 are indistinguishable when parsed as strings, and 1.50 becomes
    1.5. The spaces inserted after closing quotes are ordinary JSON whitespace.
    """
    return F.regexp_replace(
        F.regexp_replace(text, _UNESCAPED_QUOTE, '" '), _NEXT_NUMBER, '$1"#$2"'
    )


def _transform_entries(entries: Column, sql_expr: str) -> Column:
    """Apply a SQL expression to each array element, which it references as `entry`."""
    return F.call_function("transform", entries, F.expr(f"entry -> {sql_expr}"))
