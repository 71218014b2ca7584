"""A small test dataset in which nearly every row covers an edge case. The malformed payloads are synthetic."""

import json
from decimal import Decimal

from tests.landing import (
    make_catalog_item,
    timestamp_at,
    make_audit_message,
    make_avro_schema,
    catalog_table,
    make_connector,
    make_crawl_item,
    make_edge,
    make_file_edge,
    make_file_node,
    make_flink_statement,
    make_graph_file,
    make_ksql_query,
    message,
    node,
    make_poll_page,
    make_lineage_entity,
    make_metric_point,
    make_run_event,
    schema_version,
    make_table_link,
    make_topic_list,
)

ACCOUNTS_TOPIC = "confluent:kafka_topic:env-core:core.accounts"
GOLD_TABLE = "databricks://ws-core.lake.example core_lake.gold.accounts"
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    '{"a": 1} trailing',
    "{'a': 1}",
    "{}{}",
    '{"a": [1,}',
]

CLUSTERS = [
    {
        "cluster_id": "lkc-1",
        "cluster_name": "one",
        "environment_id": "env-a",
        "environment_name": "Zürich",
        "integrations": [
            None,
            {"kind": None},
            {"kind": "unity"},
            {"kind": "Unity"},
            {"kind": "Unity"},
            {"kind": "UNITY_CATALOG", "catalog_name": ""},
            {"kind": "AWS_GLUE"},
            {"kind": "GOOGLE_DATA_LINEAGE", "dataset_id": "d"},
        ],
    },
    {
        "cluster_id": "lkc-core1",
        "cluster_name": "",
        "environment_id": "env-core",
        "environment_name": "",
    },
    {
        "cluster_id": "lkc-core2",
        "cluster_name": " ",
        "environment_id": "env-core",
        "environment_name": "b",
    },
    {"cluster_id": "lkc-core3", "environment_id": "env-core", "environment_name": "B"},
]

BIGQUERY_CONFIG = {
    "connector.class": "BIGQUERYSINK",
    "project": " p\t",
    "dataset": "",
    "datasets": " d ,e",
}
LAGS = [
    None,
    {"topic_name": "a.b"},
    {"topic_name": "a.b", "lag": -5},
    {"topic_name": "gone", "lag": 9},
    {"lag": 1},
]
CRAWL_ITEMS = [
    make_crawl_item("topic", "a.b", topic={"partitions_count": 3, "is_internal": True}),
    make_crawl_item("topic", "a.b", cluster_id=None),
    make_crawl_item("topic", "a.b", environment_id="env-b", cluster_id=None),
    *(
        make_crawl_item("topic", name)
        for name in (
            None,
            "",
            "_hidden",
            "confluent.x",
            "Confluent",
            "a-b",
            "ü 🌊",
            "x:y",
        )
    ),
    make_crawl_item(
        "consumer_group", "lagging", consumer={"lags": LAGS, "offset_topics": ["a-b"]}
    ),
    make_crawl_item(
        "consumer_group",
        "moved",
        consumer={"lags": [{"topic_name": "a.b", "lag": 2**40}]},
    ),
    make_crawl_item(
        "consumer_group",
        "moved",
        consumer={"lags": LAGS[3:], "offset_topics": [None, "a.b", "a.b", "_hidden"]},
    ),
    make_crawl_item(
        "consumer_group",
        "nowhere",
        cluster_id=None,
        consumer={"offset_topics": ["a.b"]},
    ),
    make_crawl_item("consumer_group", "bare"),
    *(
        make_connector(f"broken-{n}", config, "sink", "")
        for n, config in enumerate(INVALID_JSON_OBJECTS)
    ),
    make_connector(
        "cdc",
        {
            "connector.class": "io.debezium.JdbcSink",
            "topics": "",
            "topic": "\ta.b\n, ,a.b,new",
        },
        "SINK",
    ),
    make_connector(
        "cdc",
        {
            "connection.host": "",
            "database.hostname": "h",
            "db.name": None,
            "database": "db",
        },
        "source",
    ),
    make_connector(
        "lake",
        {
            "connector.class": "x.Sink\n",
            "snowflake.database.name": "S",
            "topics": "a.b",
        },
    ),
    make_connector(
        "bucket",
        {"connector.class": "S3Sink", "s3.bucket.name": " b", "topics": "dlq-r1"},
        resource_id="r1",
    ),
    make_connector(
        "warehouse", BIGQUERY_CONFIG | {"topics": "a.b,a-b"}, resource_id="r2"
    ),
    make_connector("warehouse-in", BIGQUERY_CONFIG | {"topics": "a.b"}, "source"),
    make_connector(
        "no-dataset", BIGQUERY_CONFIG | {"datasets": " ,e", "topics": "a.b"}
    ),
    make_crawl_item("connector", "bare"),
    make_flink_statement(
        None,
        "create  table\nIF NOT EXISTS `c`.`my.table` (x INT) WITH ('kafka.topic'='', 'KAFKA.TOPIC' = 'a.b')",
        None,
    ),
    make_flink_statement(
        "first", "CREATE TABLE again WITH ('kafka.topic' = 'old')", "FAILED"
    ),
    make_flink_statement("second", "CREATE TABLE again;"),
    make_flink_statement(
        "settings",
        "  SET 'a'='b';set 'c' 'd' ; insert into c.d.again SELECT * FROM `my.table`,x JOIN again;",
        "stopped",
    ),
    make_flink_statement(
        "windowed",
        'CREATE TABLE "o"."ut" AS SELECT 1 FROM TABLE(HOP( TABLE größe, DESCRIPTOR(t))) join VALUES',
    ),
    make_flink_statement(
        "commented",
        "-- from draft\nINSERT INTO a SELECT valid_from x FROM (SELECT * FROM b)",
    ),
    make_flink_statement("nameless", "INSERT INTO a. SELECT * FROM ``"),
    make_flink_statement("no-text", None),
    make_crawl_item("ksql_table", "Straße", backing_topic="from-table"),
    make_crawl_item("ksql_stream", "STRASSE", backing_topic="from-stream"),
    make_crawl_item("ksql_stream", "alias", cluster_id=None, backing_topic="plain"),
    make_crawl_item("ksql_stream", "alias", cluster_id=None, backing_topic=""),
    make_ksql_query(
        "q1", "SELECT * FROM `strasse` JOIN Alias", [None, "", "from-table"]
    ),
    make_ksql_query(
        "q2",
        'SELECT * FROM x JOIN PLAIN WHERE y IN (SELECT z from\n"alias")',
        cluster_id=None,
    ),
    make_ksql_query("q3", None),
    schema_version(
        "a.b-value",
        7,
        make_avro_schema(
            id="long", price={"type": "bytes", "scale": 2, "doc": "é"}, new=None
        ),
    ),
    schema_version("a.b-value", 2, make_avro_schema(id="string")),
    schema_version(
        "a.b-value",
        2,
        {
            "fields": [
                7,
                None,
                {"name": ""},
                {"name": "id", "type": "int"},
                {"name": "id"},
            ]
        },
    ),
    schema_version("a.b-value", 5, "message X {}", "PROTOBUF"),
    schema_version("a.b-value", None, make_avro_schema(unnumbered="int")),
    schema_version(
        "gone-key",
        1,
        {"properties": {"z": {"type": ["a", "b"], "description": ""}, "": {}}},
        "JSON",
    ),
    schema_version("x-value-key", 1, {"type": "string"}),
    schema_version("-value", 1, {}, "JSON"),
    schema_version(
        "x-value\n",
        1,
        {"fields": [{"name": "n", "doc": "", "description": "d"}]},
        "AVRO",
    ),
    *(
        schema_version(f"broken-{n}", 1, text)
        for n, text in enumerate(INVALID_JSON_OBJECTS)
    ),
    make_crawl_item(
        "tableflow_topic",
        "a.b",
        tableflow={"table_formats": ["ICEBERG", None, "DELTA"], "display_name": ""},
    ),
    make_crawl_item("tableflow_topic", "a.b", "PENDING"),
    make_crawl_item(
        "tableflow_topic",
        None,
        tableflow={"display_name": "Renamed", "table_formats": ["delta"]},
    ),
    make_crawl_item("tableflow_topic", "a-b", cluster_id=""),
    make_crawl_item("tableflow_topic", "a-b", cluster_id="lkc-unlisted"),
    make_crawl_item(
        "governance",
        "a.b",
        governance={"owner": "ada", "classifications": ["PII", None, "pii"]},
    ),
    make_crawl_item(
        "governance",
        "a.b",
        governance={"owner": "", "description": "d", "classifications": ["PII", ""]},
    ),
    make_crawl_item("governance", "A.B", governance={"owner": "nobody"}),
    make_crawl_item("governance", "a-b"),
]

FIELDS = [
    7,
    {"name": ""},
    {"name": "ID", "type": ""},
    {"type": "int", "doc": 'a "b"\n\\'},
    {"name": "ID", "doc": "🌊"},
]
NODES = [
    node(
        ACCOUNTS_TOPIC,
        tags=["PII", "PII", None],
        attributes={"partitions": None, "partitions_count": 6},
        url="",
    ),
    node(
        "lkc:Über ReFund_🌊",
        qualified_name="lkc:Über ReFund_🌊",
        display_name="",
        tags=["pii", "Sensitive", "PII"],
    ),
    node(
        "placeless",
        cluster_id=None,
        environment_id=None,
        cluster_name="",
        attributes={"role": "dlq"},
    ),
    node(
        "nameless",
        qualified_name="",
        cluster_id="lkc-core2",
        environment_id="",
        environment_name="",
    ),
    *(
        node(f"broken-{n}", attributes=text)
        for n, text in enumerate(INVALID_JSON_OBJECTS[1:])
    ),
    node(
        "indented",
        attributes='{\r\n "a": [1.50, null, {"b": "\\u00e9\\n"}], "big": 12345678901234567890123}',
    ),
    node("empty-schema", "schema", {"fields": [{"name": ""}]}),
    node("value-schema", "schema", {"fields": FIELDS}),
    node(
        "refund-schema",
        "schema",
        {"fields": [{"name": f"f{n}", "type": "é" * 40} for n in range(900)]},
    ),
    node(
        "source",
        "external_dataset",
        system_type="external",
        url="https://files.example",
    ),
    node(
        "in",
        "connector",
        {
            "connector.class": "",
            "connector_class": "Cdc",
            "confluent_id": "lcc-1",
            "tasks_max": 0,
        },
    ),
    node(
        "job",
        "flink_job",
        {"query": "", "sql": "\t SELECT\n" + "🌊" * 90},
        cluster_id=None,
    ),
    node("a:twin", "ksqldb_query", {"sql": " ", "state": "Active"}),
    node("b:twin", "ksqldb_query"),
    node("c:twin", "connector"),
    node("group", "consumer_group", {"state": "stable", "is_simple": False}),
    node("stable", "consumer_group", {"state": "Stable"}),
    node("lake", "tableflow_table"),
    node("lake-2", "tableflow_table"),
    catalog_table(
        "unity", "UNITY_CATALOG", "c.s.t", attributes='{"workspace_url": ""}'
    ),
    catalog_table("a-namesake", "UNITY_CATALOG", "c.s.t", environment_id=None),
    catalog_table(
        "mart", "UNITY_CATALOG", "c.s.mart", cluster_id=None, display_name=""
    ),
    catalog_table("only-tables-above", "UNITY_CATALOG", "c.s.leaf"),
    catalog_table("databricks:uc_table::c.s.untyped", None, "c.s.untyped"),
    catalog_table("glue", "AWS_GLUE", "glue://d/t", environment_id=None),
    catalog_table("glue-unknown", "AWS_GLUE", "glue://d/unknown"),
    *(
        catalog_table(f"bq-{name}", "GOOGLE_DATA_LINEAGE", f"p.d.{name}")
        for name in ("t", "bytes", "far")
    ),
    node(
        "notebook", "notebook", {"job_id": 90071992547409931}, system_type="databricks"
    ),
    node("jobless", "notebook", system_type="databricks"),
]
EDGES = [
    make_edge("source", "in", "produces"),
    make_edge("in", ACCOUNTS_TOPIC, "produces", confidence=0.5),
    make_edge(ACCOUNTS_TOPIC, "missing", "has_schema"),
    make_edge(ACCOUNTS_TOPIC, "empty-schema", "has_schema", {"role": "key"}),
    make_edge(ACCOUNTS_TOPIC, "value-schema", "has_schema", {"role": "value"}),
    make_edge("lkc:Über ReFund_🌊", "refund-schema", "has_schema", "not json"),
    *(
        make_edge(ACCOUNTS_TOPIC, "job", edge_type)
        for edge_type in ("transforms", "consumes")
    ),
    *(
        make_edge("job", topic, "produces")
        for topic in (ACCOUNTS_TOPIC, "lkc:Über ReFund_🌊", "placeless", "missing")
    ),
    make_edge("missing", "mart"),
    make_edge("nameless", "nameless"),
    make_edge("group", ACCOUNTS_TOPIC, "member_of", {"max_lag": "many"}),
    make_edge("group", "missing", "member_of", {"max_lag": 5}),
    make_edge("stable", ACCOUNTS_TOPIC, "member_of", {"max_lag": 2**40}),
    *(
        make_edge(ACCOUNTS_TOPIC, tableflow_id, "materializes")
        for tableflow_id in ("lake", "lake-2")
    ),
    *(
        make_edge(topic, "lake-2", "materializes")
        for topic in ("lkc:Über ReFund_🌊", "nameless")
    ),
    *(
        make_edge("lake", table, "materializes")
        for table in ("unity", "glue-unknown", "bq-t")
    ),
    *(make_edge("lake-2", table, "materializes") for table in ("glue", "mart")),
    *(
        make_edge("unity", "mart", edge_type)
        for edge_type in ("transforms", "materializes")
    ),
    make_edge("mart", "unity"),
    make_edge("a-namesake", "only-tables-above"),
    make_edge("bq-t", "c:twin", "consumes"),
    make_edge("c:twin", "bq-far", "produces"),
]

RUNS = [
    None,
    {"run_id": 9},
    {"run_id": 2, "start_time": 5, "life_cycle_state": "RUNNING", "result_state": ""},
    {
        "run_id": 2,
        "start_time": 5,
        "life_cycle_state": "TERMINATED",
        "result_state": "SUCCESS",
    },
    {"start_time": 5},
]
DOWNSTREAMS = [
    None,
    make_table_link("c..x"),
    make_table_link("c.s.new", [""]),
    make_table_link("c.s.untyped"),
    make_table_link("c.s.mart"),
]
CATALOG_ITEMS = [
    make_catalog_item("unity_table", "c.s.t", unity={"owner": "old", "updated_at": 1}),
    make_catalog_item(
        "unity_table",
        "c.s.t",
        unity={"updated_at": 0, "column_list": [None, {}, {"column_name": "Extra"}]},
    ),
    make_catalog_item("unity_table", "c.s.mart", unity={"updated_at": 1741561199999}),
    make_catalog_item("unity_table", "c.s.new", unity={"updated_at": 1741561200000}),
    make_catalog_item(
        "unity_table", "c.s.untyped", unity={"updated_at": 1741561200000}
    ),
    make_catalog_item("unity_table", "c.s.leaf"),
    make_catalog_item(
        "glue_table",
        "glue://d/t",
        glue={
            "update_time": "None",
            "create_time": "2025-03-10 00:30:00+02:00",
            "partition_keys": ["b", None, "a"],
            "parameters": '{"kept": "", "unset": null, "lineage.stale": "x", "lineage.cluster_id": "old"}',
        },
    ),
    make_catalog_item(
        "bigquery_table",
        "p.d.t",
        bigquery={
            "num_rows": "3",
            "last_modified_time": "-5",
            "column_list": [{"column_name": "id"}],
        },
    ),
    make_catalog_item(
        "bigquery_table",
        "p.d.bytes",
        bigquery={"num_rows": "9" * 30, "num_bytes": "8", "last_modified_time": ""},
    ),
    make_catalog_item(
        "bigquery_table",
        "p.d.far",
        bigquery={"num_rows": "1.5", "last_modified_time": "9" * 18},
    ),
    make_catalog_item("table_lineage", "c.s.t", lineage={"downstreams": DOWNSTREAMS}),
    make_catalog_item(
        "table_lineage",
        "c.s.new",
        lineage={
            "downstreams": [
                make_table_link("c.s.new"),
                make_table_link("c.s.far", ["8"]),
            ]
        },
    ),
    make_catalog_item(
        "table_lineage",
        "c.s.mart",
        lineage={
            "upstreams": [
                make_table_link("c.s.t", [None, "7"], ["", "90071992547409931"])
            ]
        },
    ),
    make_catalog_item(
        "table_lineage",
        "c.s.unreached",
        lineage={"downstreams": [make_table_link("c.s.new", ["9"])]},
    ),
    make_catalog_item("table_lineage", "c.s.t"),
    make_catalog_item(
        "job",
        "90071992547409931",
        job={"job_name": "", "notebook_paths": [None, "", "/a/"], "runs": RUNS},
    ),
    *(
        make_catalog_item(
            "link", "l", bq_link={"source_fqn": "bigquery:p.d.t", "target_fqn": target}
        )
        for target in (
            None,
            "bigquery:p.d.t",
            "bigquery:p.d.new",
            "bigquery:p..x",
            "bigquery:a.b.c.d",
        )
    ),
    make_catalog_item(
        "link",
        "second-hop",
        bq_link={"source_fqn": "bigquery:p.d.new", "target_fqn": "bigquery:p.d.newer"},
    ),
    make_catalog_item(
        "process",
        "x/y",
        bq_process={
            "display_name": "confluent://env-core/lkc-core1:twin",
            "links": ["l", None],
        },
    ),
    make_catalog_item(
        "process",
        "later",
        bq_process={
            "display_name": "confluent://env-core/lkc-core1:twin",
            "links": ["second-hop"],
        },
    ),
    make_catalog_item(
        "process", "f", bq_process={"display_name": "confluent://env-core/default:job"}
    ),
]

FULL_NODE = make_file_node(
    "t",
    cluster_id="lkc",
    tags=["b", "a"],
    attributes={"n": {"y": 1, "x": "é"}, "k": "1", "z": None},
)
EQUIVALENT_NODE = FULL_NODE | {
    "tags": ["a", "b", "a"],
    "attributes": {"k": "1", "n": {"x": "é", "y": 1}},
    "url": "u",
}
JOB_NODE = make_file_node(
    "j", "flink_job", first_seen="2025-03-01T01:00:00+05:30", last_seen="soon"
)
GRAPH_FILES = [
    *(make_graph_file("g", body) for body in INVALID_JSON_OBJECTS),
    make_graph_file(
        "g",
        {
            "nodes": [FULL_NODE, JOB_NODE],
            "edges": [make_file_edge("t", "j", attributes={"gone": 1}, confidence=0)],
        },
    ),
    make_graph_file("g", {"nodes": [make_file_node("t", system="Confluent")]}),
    make_graph_file(
        "g", {"nodes": [make_file_node("t", display_name=None)], "edges": [{}]}
    ),
    make_graph_file(
        "g",
        {"nodes": [FULL_NODE], "edges": [make_file_edge("t", "t", confidence=1.01)]},
    ),
    make_graph_file("g", {"edges": [make_file_edge("t", "j")]}),
    make_graph_file(
        "g",
        json.dumps(
            {
                "nodes": [EQUIVALENT_NODE, JOB_NODE],
                "edges": [make_file_edge("t", "j")] * 2,
            },
            indent=2,
            ensure_ascii=False,
        ),
    ),
    make_graph_file(
        "g",
        {
            "nodes": [
                FULL_NODE,
                make_file_node(
                    "t", environment_id="", attributes={"k": None, 'q"': [1]}
                ),
            ]
        },
    ),
    make_graph_file("g", {"nodes": None, "other": 1}),
    make_graph_file("only-empty", {}),
    make_graph_file(
        "h",
        {
            "nodes": [
                make_file_node(ACCOUNTS_TOPIC, tags=["new"]),
                make_file_node("in", "connector"),
                make_file_node("missing", system="aws"),
            ],
            "edges": [
                make_file_edge("in", ACCOUNTS_TOPIC, "produces", confidence=None),
                make_file_edge("missing", "missing"),
            ],
        },
    ),
]

STEP_JOB = "confluent://e/c/d load_0000🌊.step3"
RUN_EVENTS = [
    *map(message, INVALID_JSON_OBJECTS),
    *(
        make_run_event(STEP_JOB, time=time)
        for time in (
            None,
            "",
            "2025",
            "now",
            "2025-02-30T00:00:00Z",
            "2025-03-05T10:00:00 CET",
        )
    ),
    *(
        make_run_event(STEP_JOB, time=time)
        for time in (
            "2025-03-04",
            "20250309T020000+0200",
            "2025-03-09T00:00:00,000001Z",
            "2025-03-05 10:00Z",
        )
    ),
    make_run_event(STEP_JOB, state="complete"),
    make_run_event(STEP_JOB, run_id=None),
    make_run_event({"namespace": "n"}),
    make_run_event(STEP_JOB, [{"name": "x"}]),
    make_run_event(
        "confluent://e load_00000xstep3",
        ["confluent://e/ t", "google://p/d t"],
        ["aws://r/d t", "google:// t", "bigquery t"],
    ),
    make_run_event(
        make_lineage_entity("plain a", sql={"query": "null"}, unset=None),
        ["x one", "x one"],
        [GOLD_TABLE],
        run_id="run-2",
    ),
    make_run_event(
        "plain a",
        ["x two"],
        [GOLD_TABLE, "x three"],
        "2025-03-05T12:00:00+02:00",
        "FAIL",
        "run-2",
    ),
    make_run_event("plain a", time="2025-03-01T00:00:00Z", run_id="run-2"),
    make_run_event(
        "plain b",
        [GOLD_TABLE],
        [make_lineage_entity("x one", schema={"fields": []})],
        run_id="",
    ),
    make_run_event(
        "plain c",
        ["x three"],
        [make_lineage_entity("x four", schema={"fields": [{}]}, odd=3)],
    ),
    make_run_event("plain d", ["x one"], ["x one", "x four"]),
    make_run_event(
        "confluent://e/c _identity_t",
        ["x unseen"],
        [
            make_lineage_entity(
                "confluent://e/c t", confluent_kafka={"tags": ["b", "a"]}
            )
        ],
    ),
    make_run_event(
        "confluent://env-core/lkc-9 in",
        [make_lineage_entity("confluent://e t", confluent_kafka={"tags": ["c"]})],
        ["confluent://env-core core.accounts"],
    ),
    message(
        {
            "eventTime": "2025-03-05T10:00",
            "eventType": "START",
            "run": {"runId": "r"},
            "job": make_lineage_entity("aws j"),
            "inputs": None,
        }
    ),
]

AUDIT_MESSAGES = [
    *map(message, INVALID_JSON_OBJECTS),
    *(make_audit_message(seconds) for seconds in (40, -20, 10, 10, 70.000001, 200)),
    make_audit_message(150, method="kafka.createTopics"),
    make_audit_message(170, method="ksql."),
    make_audit_message(0, method=""),
    make_audit_message(0, time="soon"),
    make_audit_message(0, "env-UPPER"),
    make_audit_message(5, source="crn://cloud.example"),
    make_audit_message(0, "env-b", source="", id="x"),
    *(
        make_audit_message(
            seconds, "env-core", "kafka.DeleteTopics", "x/topic=core.accounts"
        )
        for seconds in (9, 3)
    ),
    make_audit_message(0, "env-core", "kafka.DeleteTopics", "unknown"),
]

KSQL_QUERIES_RESPONSE = {"queries": [{"id": "q", "state": "RUNNING"}, {}]}
POLL_PAGES = [
    make_poll_page(-10, make_topic_list("a"), http_status=500),
    make_poll_page(0, make_topic_list("a", "b")),
    make_poll_page(10, make_topic_list("b", "b")),
    make_poll_page(20, make_topic_list("a", "b"), cluster_id=None),
    make_poll_page(30, make_topic_list("x")),
    make_poll_page(50, []),
    make_poll_page(90, make_topic_list(None)),
    make_poll_page(10, make_topic_list("a")),
    make_poll_page(30, make_topic_list("y"), http_status=None),
    *(
        make_poll_page(100 + n, body, environment_id="env-b")
        for n, body in enumerate(INVALID_JSON_OBJECTS)
    ),
    make_poll_page(0, [KSQL_QUERIES_RESPONSE, KSQL_QUERIES_RESPONSE], "ksqldb_queries"),
    make_poll_page(10, KSQL_QUERIES_RESPONSE, "ksqldb_queries"),
    make_poll_page(20, {"queries": [{"state": "q"}]}, "ksqldb_queries"),
    make_poll_page(
        0,
        {
            "z": {"status": {"connector": {"state": "PAUSED"}}},
            "count": 2,
            "a": {},
            "none": None,
        },
        "connectors",
        "env-x",
    ),
    make_poll_page(10, {}, "connectors", "env-x"),
    make_poll_page(0, {"data": [{"name": "s", "status": None}]}, "flink_statements"),
    make_poll_page(0, [make_topic_list("wrapped")], environment_id="env-y"),
    make_poll_page(0, make_topic_list("a"), "other"),
]

METRIC_POINTS = [
    *(
        make_metric_point("core.accounts", value)
        for value in (2.5, 2.5, None, float("nan"), -9.0)
    ),
    *(
        make_metric_point("core.accounts", 100.0, seconds=seconds)
        for seconds in (-3660, -3600, 0)
    ),
    *(make_metric_point(key, 1.0) for key in (None, "", "placeless")),
    make_metric_point("core.accounts", 7.0, cluster_id="lkc-other"),
    make_metric_point("Über ReFund_🌊", 0.0, "kafka.server/sent_bytes"),
    make_metric_point("indented", 5.0, "kafka.server/retained_bytes"),
    make_metric_point("lcc-1", None, "kafka.connect/sent_records"),
    make_metric_point("in", 4.0, "kafka.connect/sent_records"),
    make_metric_point("twin", 4.0, "kafka.connect/received_records"),
    make_metric_point("job", 0.0, "flink/num_records_in", cluster_id="z"),
    make_metric_point("job", 3.0, "flink/num_records_out", cluster_id="a"),
]


def make_order(
    offset, customer_id, price, status="PENDING", seconds=-1, quantity=2**31 - 1
):
    kafka_metadata = {
        "row_time": timestamp_at(seconds),
        "kafka_partition": 0,
        "kafka_offset": offset,
    }
    order_fields = {
        "price": price and Decimal(price),
        "quantity": quantity,
        "order_status": status,
    }
    return (
        {"order_id": f"o{offset}", "customer_id": customer_id}
        | order_fields
        | kafka_metadata
    )


def make_customer(offset, customer_id, name, country):
    kafka_metadata = {
        "row_time": timestamp_at(-1),
        "kafka_partition": 0,
        "kafka_offset": offset,
    }
    return {
        "customer_id": customer_id,
        "customer_name": name,
        "country": country,
    } | kafka_metadata


ORDERS = [
    *[make_order(1, "twice", "99999999.99")] * 2,
    make_order(2, "twice", "100.00", seconds=-60),
    make_order(3, None, "500.00", None, -60.000001),
    make_order(4, "unknown", "50.00", "pending"),
    make_order(5, "nameless", None, None, quantity=None),
    make_order(6, "many", "100.01"),
]
CUSTOMERS = [
    *[make_customer(1, "twice", "Ada", "NZ")] * 2,
    make_customer(2, "twice", "Ada", None),
    make_customer(3, "nameless", None, None),
    *(make_customer(10 + n, "many", f"Name {n}", "NZ") for n in range(25)),
]

EDGE_CASE_TABLES = {
    "clusters": CLUSTERS,
    "crawl_items": CRAWL_ITEMS,
    "graph_nodes": NODES,
    "graph_edges": EDGES,
    "catalog_items": CATALOG_ITEMS,
    "graph_files": GRAPH_FILES,
    "run_events": RUN_EVENTS,
    "audit_messages": AUDIT_MESSAGES,
    "poll_pages": POLL_PAGES,
    "metric_points": METRIC_POINTS,
    "shop_orders": ORDERS,
    "shop_customers": CUSTOMERS,
}
