"""Column expressions for strings and string arrays."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    rlike,
    sort_array,
    substring_index,
)

ColumnOrName = Column | str

_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_GLOB_PART = re.compile(r"\[(?P<negated>!)?+(?P<members>.[^\]]*)\]|.", re.DOTALL)


def filled(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return isnotnull(filled(text))


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return coalesce(*map(filled, cols))


def default_if_empty(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return coalesce(filled(text), lit(default))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace. Spark's `trim` removes only spaces."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def substring_after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator, or the whole string if the separator is not found."""
    return substring_index(text, separator, -1)


def format_template(pattern: str, **values: ColumnOrName) -> Column:
    """Substitute each `{name}` in `pattern` from `values`, falling back to the column of that name.

    The result is null if any of the values is null.
    """
    parts: list[ColumnOrName] = []
    for literal, name, _, _ in Formatter().parse(pattern):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(values.get(name, name))
    return concat(*parts)


def compact_array(items: ColumnOrName) -> Column:
    """Remove null elements from an array. Null input returns an empty array."""
    return coalesce(array_compact(items), array())


def sorted_distinct(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return sort_array(array_distinct(compact_array(items)))


def join_with_commas(items: ColumnOrName) -> Column:
    """Join the non-null elements with commas. Return an empty string if there are none."""
    return concat_ws(",", items)


def matches_glob(text: ColumnOrName, glob: str | None) -> Column:
    """Check whether the entire string matches a case-sensitive glob. Supports `*`, `?`, `[a-z]` and `[!a-z]`.

    Everything matches if `glob` is None.
    """
    if glob is None:
        return lit(True)
    return rlike(text, lit(rf"(?s)\A{_GLOB_PART.sub(_glob_part_to_regex, glob)}\z"))


def _glob_part_to_regex(part: re.Match) -> str:
    if part["members"]:
        char_class = re.escape(part["members"]).replace(r"\-", "-")
        return f"[^{char_class}]" if part["negated"] else f"[{char_class}]"
    return {"*": ".*", "?": "."}.get(part[0], re.escape(part[0]))
