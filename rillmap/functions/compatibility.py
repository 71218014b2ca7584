"""Forward compatibility checks for Avro and JSON Schema: data written with the new schema must be readable with the old.

Only base types are compared, so documentation, logical types, record names and notation are ignored.
"""

import json
from collections.abc import Iterator

# Reader type -> writer types that can be promoted to it. The last entry is for JSON Schema; the rest are for Avro.
_PROMOTABLE_FROM = {
    "long": ("int",),
    "float": ("int", "long"),
    "double": ("int", "long", "float"),
    "string": ("bytes",),
    "bytes": ("string",),
    "number": ("integer",),
}
# Container type without named fields -> (schema key of its element type, path segment).
_CONTAINER_TYPES = {"array": ("items", "[]"), "map": ("values", "{}")}


def is_readable(schema_type: str, text: str | None) -> bool:
    """Check that the schema type is Avro or JSON and that the text parses as a JSON object, array or string."""
    try:
        return schema_type in ("AVRO", "JSON") and isinstance(
            json.loads(text or ""), dict | list | str
        )
    except (ValueError, RecursionError):
        return False


def breaks(
    old_type: str, old_text: str, new_type: str, new_text: str
) -> list[tuple[str, str]]:
    """Return `(dotted path, reason)` for each breaking change between two parseable schemas. An empty path is the root.

    Readers ignore unknown fields, so adding a field is compatible. So is removing an optional field.
    """
    if old_type != new_type:
        return [("", f"format {old_type} -> {new_type}")]
    breaking_changes = set()
    stack = [((), json.loads(old_text), json.loads(new_text))]
    while stack:
        path, old_schema, new_schema = stack.pop()
        reader_types, writer_types = _get_base_types(old_schema), _get_base_types(
            new_schema
        )
        accepted_types = {
            base_type
            for reader in reader_types
            for base_type in (reader, *_PROMOTABLE_FROM.get(reader, ()))
        }
        if reader_types and not accepted_types >= writer_types.keys():
            breaking_changes.add(
                (path, f"{'|'.join(reader_types)} -> {'|'.join(writer_types)}")
            )
        for base_type in reader_types.keys() & writer_types.keys():
            reader, writer = reader_types[base_type], writer_types[base_type]
            if base_type in _CONTAINER_TYPES:
                key, segment = _CONTAINER_TYPES[base_type]
                stack.append(((*path, segment), reader.get(key), writer.get(key)))
            elif base_type == "enum" and "default" not in reader:
                if new_symbols := set(
                    _get_entries_of_type(writer, "symbols", str)
                ) - set(_get_entries_of_type(reader, "symbols", str)):
                    breaking_changes.add(
                        (path, f"new symbols {'|'.join(sorted(new_symbols))}")
                    )
            writer_fields = {
                names[0]: rest for names, *rest in _iter_fields(base_type, writer)
            }
            for names, field_type, is_required in _iter_fields(base_type, reader):
                match = next(
                    (writer_fields[name] for name in names if name in writer_fields),
                    None,
                )
                if match:
                    stack.append(((*path, names[0]), field_type, match[0]))
                # An Avro writer always writes a field, whether or not it has a default.
                if is_required and not (match and (match[1] or base_type == "record")):
                    breaking_changes.add(
                        (
                            (*path, names[0]),
                            "no longer required" if match else "removed",
                        )
                    )
    return sorted(
        (_sanitize_surrogates(".".join(path)), _sanitize_surrogates(reason))
        for path, reason in breaking_changes
    )


def _get_base_types(declared_type: object) -> dict[str, dict]:
    """Map each base type of a type or union to its definition. The result is empty if no type is declared or inferred."""
    base_types, stack = {}, [(declared_type, {})]
    while stack:
        value, definition = stack.pop()
        if isinstance(value, str):
            base_types[value] = definition
        elif isinstance(value, list):
            stack += [(member, definition) for member in reversed(value)]
        elif isinstance(value, dict):
            inferred_type = (
                "object"
                if "properties" in value
                else "record" if "fields" in value else None
            )
            stack.append((value.get("type", inferred_type), value))
    return base_types


def _iter_fields(
    base_type: str, definition: dict
) -> Iterator[tuple[list[str], object, bool]]:
    """Yield `([name, *aliases], type, is_required)` for each field of a record or object."""
    if base_type == "record":
        for field in _get_entries_of_type(definition, "fields", dict):
            if isinstance(field.get("name"), str) and field["name"]:
                yield [
                    field["name"],
                    *_get_entries_of_type(field, "aliases", str),
                ], field.get("type"), "default" not in field
    elif base_type == "object" and isinstance(definition.get("properties"), dict):
        required = set(_get_entries_of_type(definition, "required", str))
        yield from (
            ([name], subschema, name in required)
            for name, subschema in definition["properties"].items()
        )


def _get_entries_of_type(definition: dict, key: str, entry_type: type) -> list:
    values = definition.get(key)
    return (
        [value for value in values if isinstance(value, entry_type)]
        if isinstance(values, list)
        else []
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
