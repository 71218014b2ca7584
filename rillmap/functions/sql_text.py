"""Column expressions that extract table names from streaming SQL.

The entire statement is scanned as plain text, with no special handling of comments, literals or CTEs,
so the resulting lineage edges have a confidence below 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    transform,
)

from rillmap.functions.text import ColumnOrName, filled, compact_array

WINDOW_FUNCTIONS = ("tumble", "hop", "cumulate", "session")

# Keywords that can appear where a table name is expected but are never table names.
_NON_TABLE_KEYWORDS = (
    "select",
    "where",
    "group",
    "having",
    "order",
    "limit",
    "values",
    "set",
    *WINDOW_FUNCTIONS,
)

CASE_INSENSITIVE = "(?iU)"
QUOTED_IDENTIFIER = r'(?:`[^`]*+`|"[^"]*+")'
TABLE_NAME = rf"(?>{QUOTED_IDENTIFIER}(?:\.{QUOTED_IDENTIFIER})*+(?!\.)|[^\s;,)]++)"

_LAST_PART = rf"(?:\A|\.)({QUOTED_IDENTIFIER}|[^.]*+)\z"
_CREATE_TABLE = rf"\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?({TABLE_NAME})"
_CREATE_TABLE_AS = rf"{_CREATE_TABLE}\s+(?:WITH\s*\((?:'[^']*+'|[^)])*+\)\s*)?AS\b"
_LEADING_SETTINGS = r"\A\s*+(?:SET\s+'[^']*+'\s*+=?\s*+'[^']*+'\s*+;\s*+)*+"
_TOPIC_PROPERTY = r"'kafka\.topic'\s*=\s*'([^']+)'"

# Capture names in a lookahead, so a keyword mistaken for a name is not consumed and can still match as a keyword.
_INSERT_TARGET = rf"\bINSERT\s+INTO\s+(?=({TABLE_NAME}))"
_SOURCE = rf"\b(?:FROM|JOIN|(?:{'|'.join(WINDOW_FUNCTIONS)})\s*\(\s*TABLE)\s+(?=({TABLE_NAME}))"
_KSQL_NAME = r'\s+[`"]?(?=([\p{L}\p{N}_.]+))'


def extract_all_matches(sql: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return the given capture group from every case-insensitive match of `pattern`."""
    return compact_array(
        regexp_extract_all(sql, lit(CASE_INSENSITIVE + pattern), group)
    )


def unquoted(name: ColumnOrName) -> Column:
    """Strip the surrounding quotes from an identifier."""
    return regexp_replace(name, r'(?s)\A([`"])(.*)\1\z', "$2")


def unqualified(name: ColumnOrName) -> Column:
    """Return the last part of a qualified name, unquoted. Dots inside quotes are not separators."""
    return unquoted(regexp_extract(name, _LAST_PART, 1))


def _tables(names: Column) -> Column:
    def is_table_name(table: Column) -> Column:
        return rlike(table, lit(r"\A[^(]+\z")) & ~lower(table).isin(
            *_NON_TABLE_KEYWORDS
        )

    return array_distinct(F.filter(transform(names, unqualified), is_table_name))


def extract_target_tables(sql: ColumnOrName) -> Column:
    """Return the target tables of INSERT INTO and CREATE TABLE ... AS."""
    return _tables(
        concat(
            extract_all_matches(sql, _INSERT_TARGET),
            extract_all_matches(sql, _CREATE_TABLE_AS),
        )
    )


def extract_source_tables(sql: ColumnOrName) -> Column:
    """Return the tables in FROM and JOIN clauses and the table arguments of window functions."""
    return _tables(extract_all_matches(sql, _SOURCE))


def is_insert_or_ctas(sql: ColumnOrName) -> Column:
    """Check whether the statement is an INSERT or a CREATE TABLE ... AS, ignoring leading SET commands."""
    return rlike(
        sql,
        lit(rf"{CASE_INSENSITIVE}{_LEADING_SETTINGS}(?:INSERT\b|{_CREATE_TABLE_AS})"),
    )


def extract_created_table(sql: ColumnOrName) -> Column:
    """Return the table name from the first CREATE TABLE, or null if there is none."""
    return filled(unqualified(regexp_extract(sql, CASE_INSENSITIVE + _CREATE_TABLE, 1)))


def extract_kafka_topic(sql: ColumnOrName) -> Column:
    """Return the first non-empty `'kafka.topic'` property, or null if there is none."""
    return filled(regexp_extract(sql, CASE_INSENSITIVE + _TOPIC_PROPERTY, 1))


def extract_ksql_sources(sql: ColumnOrName) -> Column:
    """Return the stream and table names in a ksql query: FROM sources first, then JOIN sources."""
    return concat(
        extract_all_matches(sql, rf"\bFROM{_KSQL_NAME}"),
        extract_all_matches(sql, rf"\bJOIN{_KSQL_NAME}"),
    )
