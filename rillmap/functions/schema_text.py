"""Column expressions for parsing the top-level fields of Avro and JSON Schema documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    from_json,
    get,
    map_entries,
    transform,
    transform_values,
    when,
)

from rillmap.functions.json_text import (
    parse_json_objects,
    parse_json_strict,
    named_struct,
)
from rillmap.functions.text import filled, first_non_empty, is_non_empty, compact_array


def parse_schema_fields(schema_type: Column, schema_text: Column) -> Column:
    """Return an array of `(name, type, description)` structs, one per field, in document order.

    Complex types are kept as compact JSON. The result is null for other formats or if the text is not a JSON object.
    """
    avro_schema = parse_json_strict(schema_text, "STRUCT<fields ARRAY<STRING>>")
    json_schema = parse_json_strict(
        schema_text, "STRUCT<properties MAP<STRING, STRING>>"
    )
    return when(
        schema_type == "AVRO", _apply_if_not_null(avro_schema, _parse_avro_fields)
    ).when(
        schema_type == "JSON",
        _apply_if_not_null(json_schema, _parse_json_schema_fields),
    )


def _apply_if_not_null(
    document: Column, parse_fields: Callable[[Column], Column]
) -> Column:
    """Apply `parse_fields` to a non-null document, parsing the document only once."""
    return get(transform(array_compact(array(document)), parse_fields), 0)


def _parse_avro_fields(document: Column) -> Column:
    field_schema = "name STRING, type STRING, doc STRING, description STRING"
    return transform(
        F.filter(
            parse_json_objects(document["fields"], field_schema),
            lambda field: is_non_empty(field["name"]),
        ),
        lambda field: named_struct(
            name=field["name"],
            type=field["type"],
            description=first_non_empty(field["doc"], field["description"]),
        ),
    )


def _parse_json_schema_fields(document: Column) -> Column:
    properties = transform_values(
        document["properties"],
        lambda _, text: from_json(text, "type STRING, description STRING"),
    )
    return transform(
        compact_array(map_entries(properties)),
        lambda entry: named_struct(
            name=entry["key"],
            type=entry["value"]["type"],
            description=filled(entry["value"]["description"]),
        ),
    )
