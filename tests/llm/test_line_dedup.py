"""Test the suffix array against a naive suffix sort, and line deduplication against a set-based reference."""

import random
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import deduplicate_lines
from rillmap.llm.line_dedup import (
    drop_repeated_lines,
    find_duplicate_line_spans,
    with_lines_deduplicated,
)
from rillmap.llm.queries import line_deduplication
from rillmap.llm.suffix_array import SuffixArray
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    write_tables,
)


@pytest.mark.usefixtures("many_partitions")
def test_suffix_order_and_lcp_intervals_match_brute_force(spark):
    rng = random.Random(1)
    base = rng.choices("abc", k=45)
    sequences = [
        base + ["a", "b"],
        base + ["c"],
        base[7:],
        ["a"] * 21,
        ["b"],
        *(rng.choices("ab", k=12) for _ in range(9)),
    ]
    suffixes = [
        "".join(sequence[start:])
        for sequence in sequences
        for start in range(len(sequence))
    ]
    rows = [
        (position, len(suffix), suffix[0]) for position, suffix in enumerate(suffixes)
    ]
    suffix_array = SuffixArray.build(
        spark.createDataFrame(rows, "position BIGINT, length INT, symbol STRING"),
        through_depth=5,
    )
    assert suffix_array.depths[:5] == [1, 2, 4, 5, 10]
    assert [
        suffixes[row.position]
        for row in suffix_array.suffixes.orderBy("ranks").collect()
    ] == sorted(suffixes)

    prefixes = {suffix[:5] for suffix in suffixes if len(suffix) >= 5}
    groups = [
        [n for n, suffix in enumerate(suffixes) if suffix.startswith(prefix)]
        for prefix in prefixes
    ]
    expected = [
        (len(group), group[0], len(commonprefix([suffixes[n] for n in group])))
        for group in groups
        if group[1:]
    ]
    assert_same_rows(
        suffix_array.lcp_intervals(suffix_array.members(5)).select(
            "copies", "earliest", "lcp"
        ),
        expected,
    )


def brute_force_line_dedup(rows, min_lines, long_line_bytes):
    """Yield (doc_id, deduplicated text, removed line count) for each row. Rows must be in corpus order."""
    seen = set()
    for doc_id, text in rows:
        segments = []
        for line in (text or "").split("\n"):
            if segments and not line.strip(" \t\r"):
                segments[-1] += f"\n{line}"
            else:
                segments.append(line)
        lines, removed = [segment.rstrip(" \t\r\n") for segment in segments], set()
        for start, line in enumerate(lines):
            for size in {
                min_lines,
                (
                    1
                    if long_line_bytes and len(line.encode()) >= long_line_bytes
                    else min_lines
                ),
            }:
                run = tuple(lines[start : start + size])
                if line and len(run) == size:
                    removed.update(range(start, start + size) if run in seen else ())
                    seen.add(run)
        yield doc_id, (
            "\n".join(segment for n, segment in enumerate(segments) if n not in removed)
            if removed
            else text
        ), len(removed)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("min_lines", "long_line_bytes"), [(1, None), (3, 20)])
def test_removes_duplicates_and_keeps_first_occurrence(
    spark, min_lines, long_line_bytes
):
    rng = random.Random(min_lines)
    line_pool = [
        *"abcdef",
        "a ",
        "a\r",
        " a",
        "",
        " ",
        "a rather long line of text",
        "é" * 10,
    ]

    def generate_line():
        return rng.choice(line_pool) if rng.random() < 0.85 else str(rng.random())[:9]

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
        for _ in range(120)
    ]
    rows = list(zip(range(-50, 500, 3), texts + texts[::7]))
    ids, texts = zip(*rng.sample(rows, len(rows)))
    result = with_lines_deduplicated(
        make_documents(spark, texts, ids), min_lines, long_line_bytes
    )
    assert_same_rows(result, brute_force_line_dedup(rows, min_lines, long_line_bytes))


def test_duplicate_spans_are_reported_at_full_length(spark):
    docs = make_documents(spark, ["x\na\nb\nc\ny", "z\na\nb\nc\nx", "y\nz\nb\nc"])
    assert_same_rows(
        find_duplicate_line_spans(docs).drop("text_hash"),
        [(1, 1, 4, 2), (1, 2, 4, 3), (2, 2, 4, 3)],
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"{i}\n{j}\nunique {i}" for i, j in pairwise(range(30_000)))
    rows = [
        (None, "first\nsecond"),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                "7\n8\nnew\n\nfirst\n\nsecond\n",
            ]
        ),
    ]
    rows += [(40, "\nfirst\nsecond"), (41, "\n".join("r" * 9)), (50, "only\nhere")]
    expected = list(brute_force_line_dedup(rows, 2, 50))
    assert expected[-4:] == [
        (27, "new\n", 4),
        (40, "", 2),
        (41, "r", 8),
        (50, "only\nhere", 0),
    ]
    ids, texts = zip(*rows, rows[-1])
    docs = make_documents(spark, texts, ids, clashing=True).withColumn(
        "removed_lines", lit("old")
    )
    assert_same_rows(
        with_lines_deduplicated(docs).select("doc_id", "text", "removed_lines"),
        [*expected, expected[-1]],
    )

    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row[:2] for row in [*expected, expected[-1]] if row[1] or not row[2]],
    )


def test_query_matches_brute_force_without_python_udfs(
    spark, sample_folder, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    result = line_deduplication(spark, sample_folder)
    result.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 5 and not any(
        word in plans for word in ("Python", "Arrow", "Pandas", "RDD")
    )
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_folder, "documents")
    )
    assert_same_rows(result, brute_force_line_dedup(rows, 1, None))


def test_short_line_between_unique_lines_is_deduplicated(spark, tmp_path):
    # Synthetic data: one short line appears in nearly every document, and another in only two.
    texts = [
        *(f"above {n}\nShare this\nbelow {n}" for n in range(30)),
        "x\nfirst",
        "second\nx",
    ]
    expected_texts = [
        texts[0],
        *(f"above {n}\nbelow {n}" for n in range(1, 30)),
        "x\nfirst",
        "second",
    ]
    folder = write_tables(
        tmp_path, documents=pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    expected = [
        (n, text, int(text != texts[n])) for n, text in enumerate(expected_texts)
    ]
    assert_same_rows(line_deduplication(spark, folder), expected)
    deduped_df = deduplicate_lines(
        spark, make_documents(spark, [*texts, "Share this"]), folder
    )
    assert_same_rows(
        deduped_df, [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    )
