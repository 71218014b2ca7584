"""Column expressions that parse a single SELECT item or FROM item for column lineage.

They expect flattened SQL: comments are stripped, literals are emptied, and each subquery is replaced by a
`subquery_placeholder` with its id. No pattern matches nested parentheses, so there is no nesting depth limit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
)

from rillmap.functions.json_text import named_struct
from rillmap.functions.sql_text import (
    CASE_INSENSITIVE,
    QUOTED_IDENTIFIER,
    TABLE_NAME,
    WINDOW_FUNCTIONS,
    extract_all_matches,
    unquoted,
)
from rillmap.functions.text import ColumnOrName, filled

_PLACEHOLDER_DELIMITER = "\x01"
_PLACEHOLDER = rf"{_PLACEHOLDER_DELIMITER}(\d++){_PLACEHOLDER_DELIMITER}"
_IDENTIFIER = rf"(?:{QUOTED_IDENTIFIER}|[\p{{L}}_$][\w$]*+)"
_QUALIFIED_NAME = rf"{_IDENTIFIER}(?:(?:\.|->){_IDENTIFIER})*+"
_KEYWORD_END = r"(?![\w$.])"

# Keywords that can follow a FROM item, keywords that end an operand, and keywords that appear between operands.
_KEYWORDS_AFTER_INPUT = "ON|USING|INNER|LEFT|RIGHT|FULL|CROSS|NATURAL|WHERE|GROUP|HAVING|ORDER|LIMIT|WINDOW|WITHIN|PARTITION|EMIT"
_VALUE_KEYWORDS = "END|NULL|TRUE|FALSE|ASC|DESC|CURRENT_DATE|CURRENT_TIME|CURRENT_TIMESTAMP|LOCALTIME|LOCALTIMESTAMP"
_OPERATOR_KEYWORDS = "CASE|WHEN|THEN|ELSE|AND|OR|NOT|IS|IN|EXISTS|LIKE|ESCAPE|BETWEEN|DISTINCT|OVER|FROM|FOR|WHERE"

# Matches one term of an expression. Capture groups: 1 = end of an operand, 2 = column reference, 3 = subquery id.
_TERM = rf"""(?x)
    ( INTERVAL \s*+ '' \s*+ \w++ (?: \s*+ \(\d++\) )?+ (?: \s++ TO \s++ \w++ )?+
    | (?: (?:DATE|TIMESTAMP|TIME) \s*+ )?+ '' | \d[\w.]*+ | (?:{_VALUE_KEYWORDS}){_KEYWORD_END} | [)\]] (?: (?:\.|->){_IDENTIFIER} )*+ )
  | AS{_KEYWORD_END} (?: [^()] | \([^()]*+\) )*+
  | (?:EXTRACT|TIMESTAMPADD|TIMESTAMPDIFF) \s*+ \( \s*+ \w++ | TO \s++ \w++ (?= \s*+ \) )
  | TRIM \s*+ \( \s*+ (?:BOTH|LEADING|TRAILING){_KEYWORD_END}
  | (?:ROWS|RANGE) \s++ (?:BETWEEN \s++)?+ (?:UNBOUNDED | CURRENT | \d++ | INTERVAL \s*+ '' \s*+ \w++)
    \s++ (?:PRECEDING|ROW) [^)]*+
  | (?:PARTITION|ORDER) \s++ BY | NULLS \s++ (?:FIRST|LAST) | (?:{_OPERATOR_KEYWORDS}){_KEYWORD_END}
  | (?:ARRAY|MAP) (?= \s*+ \[ ) | {_QUALIFIED_NAME} (?= \s*+ \( )
  | ({_QUALIFIED_NAME}) | {_PLACEHOLDER} | \S"""

_WINDOW = (
    rf"(?:TABLE\s*+\(\s*+)?+(?:{'|'.join(WINDOW_FUNCTIONS)})\s*+\(\s*+TABLE\s++({TABLE_NAME})[^()]*?"
    rf"DESCRIPTOR\s*+\(\s*+({_IDENTIFIER})\s*+\)(?:[^()]|\(\d++\))*+[\s)]++"
)
_INPUT = (
    rf"\A\s*+(?:LATERAL\s++)?+(?:{_PLACEHOLDER}|{_WINDOW}|(?![\w.]*+\s*+\()({TABLE_NAME}))"
    rf"(?:\s++FOR\s++SYSTEM_TIME\s++AS\s++OF\s++\S++)?+"
    rf"\s*+(?:AS{_KEYWORD_END}\s*+)?+(?:(?!(?:{_KEYWORDS_AFTER_INPUT}){_KEYWORD_END})({_IDENTIFIER}))?"
)
_EXPLICIT_ALIAS = rf"(?<![\w$.])AS{_KEYWORD_END}\s*+({_IDENTIFIER})\s*+\z"
_QUANTIFIER = rf"\A\s*+(?:(?:DISTINCT|ALL){_KEYWORD_END}\s*+(?=\S))?+"


def strip_comments_and_literals(sql: ColumnOrName) -> Column:
    """Replace comments with whitespace and string literals with empty literals."""
    literal = "(')(?:[^']|'')*+'"
    line_comment = r"--[^\n]*+"
    block_comment = r"/\*.*?\*/"
    # Add a space after each block comment, since it may be the only separator between two tokens.
    through_block_comment = rf"(?s)\G(?:{QUOTED_IDENTIFIER}|{literal}|{line_comment}|(?!/\*).)*+{block_comment}"
    padded_sql = regexp_replace(
        replace(sql, lit(_PLACEHOLDER_DELIMITER), lit(" ")),
        through_block_comment,
        "$0 ",
    )
    return regexp_replace(
        padded_sql,
        rf"(?s)({QUOTED_IDENTIFIER})|{literal}|{line_comment}|{block_comment}",
        "$1$2$2",
    )


def tokens(sql: ColumnOrName) -> Column:
    """Tokenize SQL into identifiers, keywords, numbers and single-character symbols, keeping trailing whitespace."""
    return extract_all_matches(
        sql,
        rf"(?:IS\s++(?:NOT\s++)?+DISTINCT\s++FROM|{_QUALIFIED_NAME}|\d[\w.]*+|\S)\s*+",
        0,
    )


def subquery_placeholder(query_id: Column) -> Column:
    """Build the placeholder that replaces a subquery in the enclosing query."""
    return concat(
        lit(_PLACEHOLDER_DELIMITER),
        query_id.cast("string"),
        lit(f"{_PLACEHOLDER_DELIMITER} "),
    )


def extract_subquery_id(text: ColumnOrName) -> Column:
    """Return the id of the first subquery, or null if there is none."""
    return _extract_group(text, _PLACEHOLDER, 1).cast("int")


def extract_insert_columns(sql: ColumnOrName) -> Column:
    """Return the `INSERT INTO table (...)` column list, or an empty array. Columns map to SELECT items by position."""
    pattern = rf"\bINSERT\s+INTO\s+{TABLE_NAME}\s*\((?!\s*(?:SELECT|WITH)\b)([^()]*)\)"
    return _extract_identifiers(_extract_group(sql, pattern, 1))


def extract_cte_name(text: ColumnOrName) -> Column:
    """Return the CTE name from `name AS (query)`, or null if there is no match."""
    return unquoted(
        _extract_group(
            text, rf"\A\s*+({_IDENTIFIER})\s*+AS\s*+{_PLACEHOLDER_DELIMITER}", 1
        )
    )


def parse_from_item(text: ColumnOrName) -> dict[str, Column]:
    """Parse a FROM item into a `subquery` id or a table's `written_name`, with an optional `time_column` and `alias`."""
    return {
        "subquery": _extract_group(text, _INPUT, 1).cast("int"),
        "written_name": coalesce(
            _extract_group(text, _INPUT, 4), _extract_group(text, _INPUT, 2)
        ),
        "time_column": unquoted(_extract_group(text, _INPUT, 3)),
        "alias": unquoted(_extract_group(text, _INPUT, 5)),
    }


def parse_select_item(text: ColumnOrName) -> dict[str, Column]:
    """Parse a SELECT item into `terms` and an optional explicit `alias`. For `*`, `star_of` is its qualifier or empty.

    Each term holds a column `path` or a `subquery` id, plus an `ends_operand` flag.
    """
    expression = regexp_replace(
        text, rf"{CASE_INSENSITIVE}{_QUANTIFIER}|{_EXPLICIT_ALIAS}", ""
    )
    groups = arrays_zip(
        *(extract_all_matches(expression, _TERM, group) for group in (1, 2, 3))
    )
    terms = transform(
        groups,
        lambda term: named_struct(
            path=_extract_identifiers(term["1"]),
            subquery=filled(term["2"]).cast("int"),
            ends_operand=concat(term["0"], term["1"], term["2"]) != "",
        ),
    )
    return {
        "star_of": unquoted(
            get(
                extract_all_matches(
                    text, rf"{_QUANTIFIER}(?:({_IDENTIFIER})\.)*+\*\s*+\z"
                ),
                0,
            )
        ),
        "alias": unquoted(_extract_group(text, _EXPLICIT_ALIAS, 1)),
        "terms": terms,
    }


def _extract_identifiers(text: Column) -> Column:
    return transform(extract_all_matches(text, f"({_IDENTIFIER})"), unquoted)


def _extract_group(text: ColumnOrName, pattern: str, group: int) -> Column:
    return filled(regexp_extract(text, CASE_INSENSITIVE + pattern, group))
