"""Tests for column expressions, compared with standard library equivalents where available."""

import json
import random
import uuid
from datetime import datetime, timezone
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import array, explode, lit

from rillmap.functions import sql_text
from rillmap.functions.identifiers import uuid5
from rillmap.functions.json_text import (
    attribute,
    canonicalize_json_object,
    parse_json_strict,
    patch_json_object,
)
from rillmap.functions.text import matches_glob, strip, format_template
from rillmap.functions.times import format_iso_timestamp, parse_iso_timestamp
from tests.comparison import collect_rows
from tests.odd_estate import INVALID_JSON_OBJECTS


def evaluate_expression(spark, expression, texts, column_name="text"):
    df = spark.range(1).select(explode(lit(texts)).alias(column_name))
    return [value for (value,) in collect_rows(df.select(expression))]


def test_uuid5_matches_standard_library(spark):
    names = ["", "größe 🌊", *(f"job-{n}" for n in range(60))]
    assert evaluate_expression(spark, uuid5("text"), names) == [
        str(uuid.uuid5(uuid.NAMESPACE_DNS, name)) for name in names
    ]


@pytest.mark.parametrize(
    "glob",
    [
        "*",
        "a.b",
        "a?b",
        "a*/b",
        "[a-c]x",
        "[!a-c]x",
        "[]]x",
        "[x",
        "[!]",
        "a\\b",
        "[^&]x",
    ],
)
def test_glob_matching_agrees_with_fnmatchcase(spark, glob):
    texts = [
        "",
        "a.b",
        "a🌊b",
        "a\nb",
        "A.B",
        "a/x/b",
        "bx",
        "dx",
        "]x",
        "[x",
        "[!]",
        "a\\b",
        "^x",
        "a.b\n",
    ]
    assert evaluate_expression(spark, matches_glob("text", glob), texts) == [
        fnmatchcase(text, glob) for text in texts
    ]


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    assert evaluate_expression(spark, strip("text"), ["\t a b\n ", " ", None]) == [
        "a b",
        "",
        None,
    ]


def test_format_template_propagates_nulls(spark):
    assert evaluate_expression(
        spark, format_template("{{{text}}} {x}", x=lit("!")), ["a", None]
    ) == ["{a} !", None]


def test_timestamps_parse_as_utc_regardless_of_session_timezone(spark):
    noon = datetime(2025, 3, 4, 12, tzinfo=timezone.utc)
    iso_variants = [
        "2025-03-04T12:00:00",
        "2025-03-04 12:00Z",
        "20250304T063000-0530",
        "2025-03-04T14:00:00.000+02",
    ]
    assert (
        evaluate_expression(spark, parse_iso_timestamp("text"), iso_variants)
        == [noon] * 4
    )
    assert (
        evaluate_expression(
            spark,
            parse_iso_timestamp("text"),
            ["2025", "now", "2025-13-01", "2025-03-04T25:00", None],
        )
        == [None] * 5
    )


def test_iso_timestamps_round_trip(spark):
    texts = ["2025-03-10T00:00:00Z", "1969-12-31T23:59:59.000001Z"]
    assert (
        evaluate_expression(
            spark, format_iso_timestamp(parse_iso_timestamp("text")), texts
        )
        == texts
    )


def test_parse_json_strict_accepts_only_complete_objects(spark):
    parsed = evaluate_expression(
        spark,
        parse_json_strict("text", "STRUCT<a STRING>"),
        [*INVALID_JSON_OBJECTS, '{"a": 1}]}', ' {"a": [1]}\n', "{}"],
    )
    assert parsed == [None] * (len(INVALID_JSON_OBJECTS) + 1) + [
        {"a": "[1]"},
        {"a": None},
    ]


def test_parse_json_strict_rejects_json_injection(spark):
    # These suffixes are crafted to break out of an enclosing JSON document.
    suffixes = [
        '],"x":[1',
        '],"closed":true} trailing junk',
        "]}} junk",
        '],"x":[',
        ']},"found":{"y":[{}',
        ",{}",
        ",",
    ]
    assert (
        evaluate_expression(
            spark,
            parse_json_strict("text", "STRUCT<a STRING>"),
            [f"{{}}{suffix}" for suffix in suffixes],
        )
        == [None] * 7
    )


def test_json_patch_preserves_numeric_precision(spark):
    text = '{"a":12345678901234567.89,"b":1e400,"c":[-0.10,{"d":1E-400}],"e":"1.50","f":-7}'
    assert evaluate_expression(
        spark, patch_json_object("text", lit("{}")), [text, '{"a":01.5}', "{1.5:2}"]
    ) == [text, "{}", "{}"]


def test_attribute_matches_top_level_keys_regardless_of_escaping(spark):
    texts = [
        '{"a.b": 1}',
        '{"\\u0061.b": "x"}',
        '{"n": {"a.b": 1}}',
        '{"a.b": null}',
        '{"A.B": 1}',
    ]
    assert evaluate_expression(spark, attribute("a.b"), texts, "attributes") == [
        "1",
        "x",
        None,
        None,
        None,
    ]


def test_json_patch_preserves_types_and_unpatched_fields(spark):
    texts = evaluate_expression(
        spark,
        patch_json_object("text", lit('{"b": null, "c": "1"}')),
        ['{"a": [null], "b": 2}', "broken"],
    )
    assert list(map(json.loads, texts)) == [
        {"a": [None], "b": None, "c": "1"},
        {"b": None, "c": "1"},
    ]


def generate_random_object(rng, depth=0):
    def random_string():
        return "".join(
            rng.choices(
                ['"', "\\", ":", ",", "{", "}", "[", "]", " ", "\n", "1", "é", "🌊"],
                k=rng.randrange(4),
            )
        )

    def random_value():
        nested = (
            [
                generate_random_object(rng, depth + 1),
                [random_string(), generate_random_object(rng, depth + 1)],
            ]
            if depth < 2
            else []
        )
        return rng.choice(
            [
                random_string(),
                random_string(),
                "null",
                None,
                True,
                1,
                1.0,
                -2.5e-9,
                10**30,
                *nested,
            ]
        )

    return {random_string(): random_value() for _ in range(rng.randrange(4))}


def test_random_json_objects_round_trip_through_empty_patch(spark):
    rng = random.Random(2)
    objects = [generate_random_object(rng) for _ in range(300)]
    texts = [
        json.dumps(obj, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5)
        for obj in objects
    ]
    rebuilt = evaluate_expression(spark, patch_json_object("text", lit("{}")), texts)
    assert [json.dumps(json.loads(text)) for text in rebuilt] == list(
        map(json.dumps, objects)
    )


def test_json_canonicalization_ignores_formatting_but_preserves_types(spark):
    texts = [
        '{"a": {"x": 1, "y": "é"}, "b": null}',
        '{ "a": {"y": "\\u00e9", "x": 1.0}}',
        '{"a": {"x": "1", "y": "é"}}',
    ]
    original, reformatted, retyped = evaluate_expression(
        spark, canonicalize_json_object("text"), texts
    )
    assert original == reformatted != retyped
    collision_candidates = [
        json.dumps({"a": [text]})
        for text in ("é", "ü", "%C3%A9", "🌊", "🌋", "\\uD83C\\uDF0A")
    ]
    assert len(
        set(
            map(
                str,
                evaluate_expression(
                    spark, canonicalize_json_object("text"), collision_candidates
                ),
            )
        )
    ) == len(collision_candidates)


@pytest.mark.parametrize(
    ("sql", "read", "written"),
    [
        ("INSERT INTO `c`.db.`a.b` SELECT * FROM c.`x.y`;", ["x.y"], ["a.b"]),
        ("create table t with ('note' = 'a (b)') as select * from s", ["s"], ["t"]),
        ("CREATE TABLE t (a INT, b AS a + 1)", [], []),
        ("-- copied from\nFROM s JOIN (SELECT 1)", ["FROM", "s"], []),
        ("SELECT " + "a, " * 100_000 + "b FROM far_down", ["far_down"], []),
    ],
    ids=[
        "mixed quoting",
        "parentheses in an option",
        "plain DDL",
        "keyword as a name",
        "long text",
    ],
)
def test_extracts_source_and_target_tables_from_full_statement(
    spark, sql, read, written
):
    assert evaluate_expression(
        spark,
        array(
            sql_text.extract_source_tables("text"),
            sql_text.extract_target_tables("text"),
        ),
        [sql],
    ) == [[read, written]]


def test_is_insert_or_ctas_skips_many_leading_set_statements(spark):
    assert evaluate_expression(
        spark,
        sql_text.is_insert_or_ctas("text"),
        ["SET 'a' = 'b'; " * 20_000 + "INSERT INTO t"],
    ) == [True]
