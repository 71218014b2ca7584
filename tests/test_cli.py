"""End-to-end tests that chain CLI commands as in normal use."""

import json

import pytest

from rillmap.cli import main
from rillmap.streaming.run_events import read_run_history
from tests.landing import make_file_edge, make_file_node


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line, status=0):
        assert main(command_line.split()) == status
        return json.loads(capsys.readouterr().out)

    return run_command


def test_each_job_reads_graph_written_by_upstream_job(run, odd_folder, tmp_path):
    graph_path = tmp_path / "graph"
    common_args = f"--landing {odd_folder} --as-of 2025-03-10"
    node_count = run(
        f"extract {common_args} --output {graph_path} --environment env-a --without ksql"
    )["counts"]["nodes"]
    assert (
        run(
            f"enrich {common_args} --graph {graph_path} --output {graph_path} --no-catalogs"
        )["counts"]["nodes"]
        == node_count
    )
    assert (
        run(f"export --graph {graph_path} --output {tmp_path}/json")["counts"]["nodes"]
        == node_count
    )
    assert (
        run(
            f"import --landing {odd_folder} --graph {graph_path} --output {graph_path}"
        )["counts"]["nodes"]
        == node_count + 5
    )
    run(f"follow --landing {odd_folder} --base {graph_path} --output {tmp_path}/live")
    report = run(
        f"publish {common_args} --graph {tmp_path}/live --output {tmp_path} --to glue --to unity_external",
        status=1,
    )
    assert (
        list(report["errors"]) == ["glue.missing"]
        and report["counts"]["unity_external.objects"]
    )


def test_stream_watch_query_and_shop_commands(run, spark, odd_folder, tmp_path):
    landing_arg = f"--landing {odd_folder}"
    run(f"stream runs {landing_arg} --output {tmp_path}/runs")
    assert read_run_history(spark, f"{tmp_path}/runs").count() == 4
    assert run(
        f"watch {landing_arg} --output {tmp_path}/watch --cooldown 3600 --as-of 2025-03-10"
    )["counts"] == {"bursts": 0}
    assert run(f"query top_orders {landing_arg} --output {tmp_path}")["counts"] == {
        "rows": 20
    }
    assert (
        run(f"shop {landing_arg} --schema cli_test")["counts"]["mirror.orders_v2"] == 7
    )


def test_loads_json_in_filename_order_and_traces_lineage(run, spark, tmp_path):
    documents = {
        "2.json": {"nodes": [make_file_node("a", display_name="Später")]},
        "1.json": {
            "nodes": [make_file_node("a"), make_file_node("b")],
            "edges": [make_file_edge("a", "b")],
        },
        "3.json": [],
    }
    for name, document in documents.items():
        (tmp_path / name).write_text(
            json.dumps(document, indent=2, ensure_ascii=False), encoding="utf-8"
        )
    counts = run(f"load {tmp_path}/*.json --output {tmp_path}/graph")["counts"]
    assert counts == {"nodes": 2, "edges": 1, "imported_files": 2, "rejected_files": 1}
    assert run(
        f"trace downstream --graph {tmp_path}/graph --output {tmp_path} --search SPÄT"
    )["counts"] == {"rows": 1}
    assert spark.read.parquet(f"{tmp_path}/downstream").first() == (
        "a",
        "b",
        1,
        "kafka_topic",
    )
