"""Column expressions for JSON strings. Malformed input returns null or an empty value instead of raising an error."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    contains,
    create_map,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    map_zip_with,
    nullif,
    nvl2,
    regexp_replace,
    replace,
    rlike,
    startswith,
    substr,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    url_decode,
    url_encode,
    when,
)

from rillmap.functions.text import (
    ColumnOrName,
    join_with_commas,
    first_non_empty,
    compact_array,
    sorted_distinct,
    format_template,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Sentinel for text inserted by this library. It is random so that input cannot forge it, and never appears in results.
_DECIMAL_MARKER = secrets.token_hex(8)


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse exactly one complete JSON value of the given type, or return null.

    On its own, `from_json` ignores trailing content and returns a struct of nulls for malformed input. Wrapping the
    input in an envelope makes both detectable without an extra pass. The envelope must contain only its two sentinel
    keys, which rejects input that closes or reopens it.
    """
    envelope = from_json(
        concat(
            lit(f'{{"found":{{"{_DECIMAL_MARKER}":['),
            text,
            lit(f'],"{_DECIMAL_MARKER}.":[]}}}}'),
        ),
        f"found MAP<STRING, ARRAY<{data_type}>>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_envelope = f"e.corrupt IS NULL AND map_keys(e.found) = array('{_DECIMAL_MARKER}', '{_DECIMAL_MARKER}.')"
    extract_value = expr(
        f"e -> IF({is_valid_envelope} AND size(e.found['{_DECIMAL_MARKER}']) = 1, e.found['{_DECIMAL_MARKER}'][0], NULL)"
    )
    return get(call_function("transform", array(envelope), extract_value), 0)


def quote_decimals(text: ColumnOrName) -> Column:
    """Convert JSON decimals to sentinel-prefixed strings so that parsing does not round them to doubles."""
    skip_pattern = rf'(?:"{_STRING_BODY}"|[^"\d-]++|-?\d++(?![.eE]))*+'
    quoted = regexp_replace(
        text,
        rf"\G({skip_pattern})({_NUMBER_PATTERN})(?!\s*+:)",
        f'$1"{_DECIMAL_MARKER}$2"',
    )
    return call_function("if", rlike(text, lit(r"\d[.eE][-+\d]")), quoted, text)


def unquote_decimals(value: ColumnOrName) -> Column:
    """Reverse `quote_decimals` in a value that was parsed as a string."""
    restored = regexp_replace(value, f'"?{_DECIMAL_MARKER}([^"]*+)"?', "$1")
    return call_function("if", contains(value, lit(_DECIMAL_MARKER)), restored, value)


def attribute(key: str, data_type: str = "STRING") -> Column:
    """Extract a field from the `attributes` column, as a string by default. Return null if it is missing or JSON null."""
    # Most nodes lack most attributes, so a cheap substring check avoids parsing. Escaped keys still need a full parse.
    may_have_key = expr(
        rf"""contains(attributes, '"{key}"') OR contains(attributes, r'\u00')"""
    )
    return when(
        may_have_key,
        parse_json_strict("attributes", f"STRUCT<`{key}` {data_type}>")[key],
    )


def coalesce_attributes(*keys: str) -> Column:
    """Return the first non-empty attribute, for values that different sources store under different keys."""
    return first_non_empty(*map(attribute, keys))


def is_object(json_value: Column) -> Column:
    """Check whether a value that Spark has already parsed as a string is a JSON object."""
    return startswith(json_value, lit("{"))


def parse_json_objects(json_values: ColumnOrName, schema: str) -> Column:
    """Parse the objects in an array of JSON values, skipping all other elements."""
    return transform(
        F.filter(compact_array(json_values), is_object),
        lambda value: from_json(value, schema),
    )


def json_to_map(text: ColumnOrName) -> Column:
    """Parse an object into a map of raw JSON values, preserving types, nulls and precision. Non-objects give an empty map."""
    return transform_values(
        _json_to_map_lossy(quote_decimals(text)),
        lambda _, value: unquote_decimals(value),
    )


def _json_to_map_lossy(text: ColumnOrName) -> Column:
    """Parse a JSON object like `json_to_map`, but round and format decimals as doubles.

    `"1"` and `1` are indistinguishable when parsed as strings, so string values are first prefixed with a colon.
    VARIANT would also preserve types, but Spark serializes it using the JVM's default charset.
    """

    def restore_json_value(_: Column, value: Column) -> Column:
        non_string_value = coalesce(
            regexp_replace(value, f'(?:(:)":|")({_STRING_BODY})"', '$1"$2"'),
            lit("null"),
        )
        return when(
            startswith(value, lit(":")), quote_json_string(substr(value, lit(2)))
        ).otherwise(non_string_value)

    marked_json = regexp_replace(text, rf'(?:(:)\s*+)?"({_STRING_BODY}"?)', '$1"$1$2')
    return transform_values(
        coalesce(parse_json_strict(marked_json, "MAP<STRING, STRING>"), create_map()),
        restore_json_value,
    )


def map_to_json(members: Column) -> Column:
    """Serialize a map of raw JSON values as a JSON object."""
    pairs = transform_values(
        members, lambda key, value: concat(quote_json_string(key), lit(":"), value)
    )
    return format_template("{{{pairs}}}", pairs=join_with_commas(map_values(pairs)))


def quote_json_string(text: ColumnOrName) -> Column:
    """Encode text as a JSON string literal. Null input returns null."""
    return nullif(btrim(to_json(array(text)), lit("[]")), lit("null"))


def present_keys(text: ColumnOrName) -> Column:
    """Return the sorted keys of a JSON object's non-null members."""
    members = parse_json_strict(text, "MAP<STRING, STRING>")
    return sorted_distinct(
        map_keys(map_filter(members, lambda _, value: isnotnull(value)))
    )


def named_struct(**members: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(part for name, value in members.items() for part in (lit(name), value))
    )


def json_object(**members: ColumnOrName) -> Column:
    """Build a JSON object, omitting null members."""
    return to_json(named_struct(**members), {"ignoreNullFields": "true"})


def json_object_with_nulls(**members: ColumnOrName) -> Column:
    """Build a JSON object with explicit nulls, which clear existing values when attributes are merged."""
    return to_json(named_struct(**members), {"ignoreNullFields": "false"})


def json_object_from_raw(**members: ColumnOrName) -> Column:
    """Build a JSON object from already serialized JSON values, omitting null members."""
    pairs = (concat(lit(f'"{key}":'), value) for key, value in members.items())
    return format_template("{{{pairs}}}", pairs=concat_ws(",", *pairs))


def patch_json_object(text: ColumnOrName, patch: ColumnOrName) -> Column:
    """Shallow-merge `patch` into a JSON object. A null patch leaves the input unchanged."""
    members = map_zip_with(
        json_to_map(text), json_to_map(patch), lambda _, old, new: coalesce(new, old)
    )
    return nvl2(patch, map_to_json(members), text)


def filter_json_keys(
    text: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Filter a JSON object to the members whose keys satisfy `predicate`."""
    return map_to_json(map_filter(json_to_map(text), lambda key, _: predicate(key)))


def canonicalize_json_object(text: ColumnOrName) -> Column:
    """Return a canonical form for comparison that ignores key order, whitespace, escapes and top-level null members."""
    normalized = map_to_json(
        map_filter(_json_to_map_lossy(text), lambda _, value: value != "null")
    )
    # Parsing as VARIANT sorts keys recursively.
    return to_json(try_parse_json(_escape_non_ascii(normalized)))


def _escape_non_ascii(json_text: Column) -> Column:
    """Percent-encode non-ASCII characters and `\\u` escapes in JSON without introducing collisions."""
    encoded = replace(url_encode(json_text), lit("%5C%5C"), lit("%FF"))
    return url_decode(regexp_replace(encoded, "%([89A-F]|25|5Cu)", "%25$1"))
