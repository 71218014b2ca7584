"""Tests for column lineage and schema compatibility, using crawls with hand-computed expected results."""

import json
import random
import re

import pytest

from rillmap.functions.compatibility import breaks
from rillmap.queries.extraction import (
    breaking_change_impact,
    column_lineage,
    schema_compatibility,
)
from tests.brute_force import Estate
from tests.brute_force.crawl import flink_lineage, ksql_lineage
from tests.brute_force.estate import group_by_key
from tests.comparison import assert_same_rows
from tests.landing import (
    make_avro_schema,
    make_connector,
    make_crawl_item,
    make_flink_statement,
    make_ksql_query,
    write_landing_tables,
    schema_version,
)

# Statement name -> (SQL, expected rows). Each row lists the output column, source topic, source field and derivation.
STATEMENTS = {
    "aliases": (
        "SELECT o.id, c.name AS buyer, 'from x, y' AS label FROM `db`.`orders_t` AS o JOIN customers c ON o.id = c.id",
        ["id orders id copied", "buyer customers name renamed", "label - - constant"],
    ),
    "star": (
        "SELECT * FROM orders LEFT JOIN opaque USING (id)",
        [
            "id orders id copied",
            "price orders price copied",
            "at orders at copied",
            "* opaque * copied",
        ],
    ),
    "qualified-star": (
        "SELECT c.* FROM orders o JOIN customers c ON true",
        ["id customers id copied", "name customers name copied"],
    ),
    "expressions": (
        "SELECT CAST(POWER(price * 2, 1) AS DECIMAL(9, 2)) + ID AS total, EXTRACT(HOUR FROM `at`), COUNT(*) AS n"
        " FROM orders",
        [
            "total orders price computed",
            "total orders id computed",
            "EXPR$1 orders at computed",
            "n - - constant",
        ],
    ),
    "keywords": (
        "SELECT DISTINCT CASE WHEN price IS NOT NULL THEN at + INTERVAL '1' DAY END AS due /* FROM x */ FROM orders",
        ["due orders price computed", "due orders at computed"],
    ),
    "unqualified": (
        "SELECT name, price FROM orders JOIN customers USING (id)",
        ["name customers name copied", "price orders price copied"],
    ),
    "window": (
        "SELECT w.price FROM TABLE(TUMBLE(TABLE orders_t, DESCRIPTOR(at), INTERVAL '1' MINUTE)) w",
        ["price orders price copied"],
    ),
    "column-list": (
        "(`key`, price) SELECT id, price * 2 AS ignored FROM orders",
        ["key orders id renamed", "price orders price computed"],
    ),
    "subquery": (
        "SELECT s.id FROM (SELECT * FROM orders) s JOIN customers c ON true",
        ["id orders id copied"],
    ),
    "cte": (
        "WITH recent AS (SELECT * FROM orders WHERE f(at)) SELECT price FROM recent",
        ["price orders price copied"],
    ),
    "union": (
        "SELECT id FROM orders UNION ALL SELECT id FROM customers",
        ["id orders id copied", "id customers id copied"],
    ),
    "union-by-position": (
        "SELECT * FROM customers UNION SELECT at, price + 1 AS other FROM orders UNION ALL (SELECT 1, id FROM orders)",
        ["id customers id copied", "id orders at renamed"]
        + [
            "name customers name copied",
            "name orders price computed",
            "name orders id renamed",
        ],
    ),
    "hiding-alias": (
        "SELECT id FROM (SELECT price AS id FROM orders) s",
        ["id orders price renamed"],
    ),
    "inner-expression": (
        "SELECT total FROM (SELECT price * 2 AS total FROM orders) s",
        ["total orders price computed"],
    ),
    "star-of-subquery": (
        "SELECT * FROM (SELECT id FROM orders) s",
        ["id orders id copied"],
    ),
    "joined-cte": (
        "WITH r AS (SELECT o.price AS p FROM orders o JOIN customers c ON o.id = c.id) SELECT p FROM r",
        ["p orders price renamed"],
    ),
    "shadowing-ctes": (
        "WITH orders AS (SELECT at AS id FROM orders), b AS (WITH orders AS (SELECT name id FROM customers)"
        " SELECT * FROM orders) SELECT orders.id, b.id AS other FROM orders, b",
        ["id orders at renamed", "other customers name renamed"],
    ),
    "implied-aliases": (
        "SELECT price cost, NOT id, TRUE `from`, CASE WHEN at > 0 THEN 'it''s -- x' END größe,"
        " id/* , at */k FROM orders",
        ["cost orders price renamed", "EXPR$1 orders id computed", "from - - constant"]
        + ["größe orders at computed", "k orders id renamed"],
    ),
    "comma-join": (
        "SELECT o.id, c.name FROM orders o, customers c GROUP BY o.id, opaque",
        ["id orders id copied", "name customers name copied"],
    ),
    "scalar-subqueries": (
        "SELECT (SELECT max(name) FROM customers) AS m, (SELECT id + price FROM customers WHERE id = o.at) n"
        " FROM orders o",
        [
            "m customers name computed",
            "n customers id computed",
            "n orders price computed",
        ],
    ),
    "filter-subquery": (
        "SELECT id FROM orders WHERE id IN (SELECT id FROM customers);",
        ["id orders id copied"],
    ),
    "window-column": (
        "SELECT window_start FROM TUMBLE(TABLE orders, DESCRIPTOR(at), INTERVAL '1' MINUTE)",
        ["window_start orders at computed"],
    ),
    "window-star": (
        "SELECT * FROM (SELECT w.* FROM TABLE(HOP(TABLE hours, DESCRIPTOR($rowtime), INTERVAL '1' DAY)) AS w)",
        [
            "n hours n copied",
            *(
                f"window_{edge} hours $rowtime computed"
                for edge in ("start", "end", "time")
            ),
        ],
    ),
    "members": (
        "SELECT o.at.zone AS a, at.zone AS b, price[1] AS c, SUM(id) OVER (ORDER BY at DESC ROWS 2 PRECEDING) d"
        " FROM orders o",
        ["a orders at computed", "b orders at computed", "c orders price computed"]
        + ["d orders id computed", "d orders at computed"],
    ),
    "unlisted-fields": (
        "SELECT a.gone, other FROM (SELECT * FROM orders) a JOIN (SELECT * FROM opaque) b ON true",
        ["gone orders gone copied", "other opaque other copied"],
    ),
    "deep-expression": (
        f"SELECT {'COALESCE(' * 50}price{', 0)' * 50} AS x FROM orders",
        ["x orders price computed"],
    ),
    "deep-subqueries": (
        "".join(f"SELECT * FROM (SELECT c{n + 1} AS c{n} FROM (" for n in range(25))
        + f"SELECT price AS c25 FROM orders{') s' * 50}",
        ["c0 orders price renamed"],
    ),
    "values": ("VALUES (1, 'SELECT id FROM orders')", ["- - - unknown"]),
}


def generate_corrupted_statement(rng):
    """Return a random test statement with some of its tokens dropped or replaced."""
    noise_tokens = [
        *"( ) ( ) [ ] , ; * . ' ` -- /* SELECT FROM WITH AS UNION JOIN".split(),
        "\x015\x01",
        "",
    ]
    tokens = re.findall(r"\w+|\S", rng.choice(list(STATEMENTS.values()))[0])
    return "INSERT INTO result " + " ".join(
        token if rng.random() < 0.85 else rng.choice(noise_tokens) for token in tokens
    )


def shorten_node_id(node_id):
    return node_id and node_id.split(":")[-1]


@pytest.fixture(scope="module")
def traced(spark, tmp_path_factory):
    crawl = [
        schema_version(
            "orders-value", 1, make_avro_schema(id="long", price="double", at="long")
        ),
        schema_version(
            "customers-value", 1, make_avro_schema(id="long", name="string")
        ),
        schema_version(
            "hours-value", 1, make_avro_schema(window_start="long", n="long")
        ),
        make_flink_statement("cut-off", "INSERT INTO result SELECT (id, (SELECT"),
        make_flink_statement(
            "unbalanced", "INSERT INTO result SELECT id)) FROM (SELECT * FROM ) x, ,"
        ),
        *(
            make_flink_statement(
                f"garbled-{n}", generate_corrupted_statement(random.Random(n))
            )
            for n in range(300)
        ),
        make_flink_statement(
            "ddl", "CREATE TABLE orders_t (id BIGINT) WITH ('kafka.topic' = 'orders')"
        ),
        make_flink_statement("union", "INSERT INTO result SELECT outdated FROM orders"),
        *(
            make_flink_statement(name, f"INSERT INTO result {sql}")
            for name, (sql, _) in STATEMENTS.items()
        ),
        make_crawl_item("ksql_stream", "ORDER_STREAM", backing_topic="orders"),
        make_ksql_query(
            "ksql",
            "CREATE STREAM s AS SELECT PRICE, o.GONE FROM order_stream o EMIT CHANGES;",
            ["result"],
        ),
    ]
    rows = column_lineage(
        spark,
        write_landing_tables(tmp_path_factory.mktemp("columns"), crawl_items=crawl),
    ).collect()
    assert {shorten_node_id(row.target_id) for row in rows} == {"result"}
    return group_by_key((shorten_node_id(row.job_id), row) for row in rows)


@pytest.mark.parametrize("name", STATEMENTS)
def test_output_columns_are_traced_to_source_fields(traced, name):
    actual = [
        (r.column_name, shorten_node_id(r.source_id), r.source_field, r.derivation)
        for r in traced[name]
    ]
    assert sorted(" ".join(part or "-" for part in row) for row in actual) == sorted(
        STATEMENTS[name][1]
    )


def test_field_missing_from_schema_is_flagged(traced):
    assert {(row.source_field, row.in_schema) for row in traced["ksql"]} == {
        ("price", True),
        ("GONE", False),
    }


def test_column_lineage_is_subset_of_table_lineage_except_for_comma_joins(
    spark, odd_folder, sample_folder
):
    for folder, comma_join_sources in ((odd_folder, {"x"}), (sample_folder, set())):
        estate = Estate(folder)
        edges = {edge[:2] for edge in flink_lineage(estate) + ksql_lineage(estate)}
        rows = column_lineage(spark, folder).collect()
        assert rows and all(
            row.target_id is None or (row.job_id, row.target_id) in edges
            for row in rows
        )
        read_edges = {
            (row.source_id, row.job_id)
            for row in rows
            if row.source_id not in (None, row.target_id)
        }
        assert {
            shorten_node_id(source_id) for source_id, _ in read_edges - edges
        } == comma_join_sources


def make_json_schema(required=(), **properties):
    return {"type": "object", "properties": properties, "required": required}


def with_field(record, **field):
    return record | {"fields": [*record["fields"], field]}


def make_enum_schema(*symbols, **attributes):
    return {"type": "enum", "symbols": symbols} | attributes


@pytest.mark.parametrize(
    ("old", "new", "expected"),
    [
        (make_avro_schema(a="string"), make_avro_schema(a={"type": "string"}), []),
        (
            make_avro_schema(a=make_avro_schema(b="int")),
            make_avro_schema(
                a=make_avro_schema(b="int") | {"doc": "new", "name": "Other"}
            ),
            [],
        ),
        (
            make_avro_schema(a=make_avro_schema(b="int")),
            make_avro_schema(
                a=with_field(
                    make_avro_schema(b="int"),
                    name="c",
                    type=["null", "int"],
                    default=None,
                )
            ),
            [],
        ),
        (
            make_avro_schema(a=["null", "double"]),
            make_avro_schema(a={"type": "long", "logicalType": "timestamp-millis"}),
            [],
        ),
        (
            with_field(make_avro_schema(), name="a", type="int", aliases=["b"]),
            make_avro_schema(b="int"),
            [],
        ),
        (
            make_avro_schema(a="int"),
            with_field(make_avro_schema(), name="b", type="int", aliases=["a"]),
            [("a", "removed")],
        ),
        (
            make_avro_schema(a="int", b="int"),
            make_avro_schema(),
            [("a", "removed"), ("b", "removed")],
        ),
        (
            make_avro_schema(a="int"),
            make_avro_schema(a=["null", "int"]),
            [("a", "int -> null|int")],
        ),
        (
            make_avro_schema(a=["null", make_avro_schema(b="int")]),
            make_avro_schema(a=make_avro_schema(b="string")),
            [("a.b", "int -> string")],
        ),
        (
            make_avro_schema(a={"type": "array", "items": make_avro_schema(b="int")}),
            make_avro_schema(a={"type": "array", "items": make_avro_schema()}),
            [("a.[].b", "removed")],
        ),
        (
            make_avro_schema(a=make_enum_schema("X", "Y")),
            make_avro_schema(a=make_enum_schema("Z", "X")),
            [("a", "new symbols Z")],
        ),
        (
            make_avro_schema(a=make_enum_schema("X", default="X")),
            make_avro_schema(a=make_enum_schema("X", "Z")),
            [],
        ),
        ("int", "long", [("", "int -> long")]),
        (
            make_json_schema(["a"], a={}),
            make_json_schema(a={}),
            [("a", "no longer required")],
        ),
        (
            make_json_schema(a={"type": "string"}),
            make_json_schema(a={"$ref": "#/other"}),
            [],
        ),
        (
            make_json_schema(a={"type": "integer"}),
            make_json_schema(a={"type": ["number"]}),
            [("a", "integer -> number")],
        ),
    ],
)
def test_schema_comparison_checks_reader_compatibility(old, new, expected):
    assert breaks("AVRO", json.dumps(old), "AVRO", json.dumps(new)) == expected


def test_only_breaking_changes_are_flagged(spark, tmp_path):
    optional_field = {"name": "note", "type": ["null", "string"], "default": None}
    crawl = [
        schema_version(
            "t-value",
            1,
            with_field(
                make_avro_schema(id="long", size=["null", "int"]), **optional_field
            ),
        ),
        schema_version(
            "t-value", 2, make_avro_schema(id="int", size="int", added="string")
        ),
        schema_version("t-value", 4, make_avro_schema(id="long", size="int")),
        schema_version("t-value", 3, '{"type": "record", "fields": ['),
        schema_version(
            "j-key",
            1,
            make_json_schema(["a"], a={}, b={}, n={"type": "number"}),
            "JSON",
        ),
        schema_version("j-key", 2, make_json_schema(n={"type": "integer"}), "JSON"),
        make_crawl_item("topic", "t"),
        make_crawl_item("consumer_group", "group", consumer={"offset_topics": ["t"]}),
        make_connector("sink", {"topics": "t"}, "sink"),
        make_connector("source", {"topics": "t"}, "source"),
        make_flink_statement("job", "INSERT INTO u SELECT * FROM t"),
    ]
    flagged_df = schema_compatibility(
        spark, write_landing_tables(tmp_path, crawl_items=crawl)
    )
    consumer_types = ("consumer_group", "connector", "flink_job")
    assert_same_rows(
        flagged_df.select(
            "subject",
            "version",
            "previous_version",
            "field_path",
            "reason",
            "consumer_type",
        ),
        [
            ("j-key", 2, 1, "a", "removed", None),
            *(
                ("t-value", 4, 2, "added", "removed", consumer_type)
                for consumer_type in consumer_types
            ),
            *(
                ("t-value", 4, 2, "id", "int -> long", consumer_type)
                for consumer_type in consumer_types
            ),
        ],
    )


def test_breaking_change_propagates_downstream_by_shortest_path(spark, tmp_path):
    crawl = [
        schema_version(
            "a-value",
            1,
            make_avro_schema(
                id="int",
                gone="int",
                nested=make_avro_schema(x="int"),
                fine="int",
                unread="int",
            ),
        ),
        schema_version(
            "a-value",
            2,
            make_avro_schema(id="long", nested=make_avro_schema(), fine="int"),
        ),
        schema_version("a-key", 1, make_avro_schema(fine="int")),
        schema_version("a-key", 2, make_avro_schema()),
        schema_version("e-value", 1, make_avro_schema(x="int")),
        make_flink_statement("first", "INSERT INTO outdated SELECT id FROM a"),
    ]
    supplement = [
        make_flink_statement(
            "first",
            "INSERT INTO b SELECT id, gone + 1 AS sum, a.nested.x AS x, fine FROM a",
        ),
        make_flink_statement("second", "INSERT INTO c SELECT id, sum FROM b"),
        make_flink_statement("another", "INSERT INTO c SELECT sum FROM b"),
        make_flink_statement("shortcut", "INSERT INTO c SELECT id FROM a"),
        make_flink_statement("loop", "INSERT INTO a SELECT id FROM c"),
        make_flink_statement("all", "INSERT INTO f SELECT *, y FROM e"),
        schema_version(
            "a-value",
            3,
            make_avro_schema(id="string", nested=make_avro_schema(), fine="int"),
        ),
        schema_version("e-value", 2, make_json_schema(), "JSON"),
    ]
    actual = breaking_change_impact(
        spark,
        write_landing_tables(tmp_path, crawl_items=crawl, crawl_supplement=supplement),
    ).collect()
    assert sorted(
        " ".join(shorten_node_id(str(value)) for value in row) for row in actual
    ) == [
        "a gone b sum 2 1 first",
        "a gone c sum 2 2 another",
        "a id b id 3 1 first",
        "a id c id 3 1 shortcut",
        "a nested b x 2 1 first",
        "e * f * 2 1 all",
        "e y f y 2 1 all",
    ]
