"""Test winnowing-based overlap detection against a brute-force lookup of every window."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rillmap.llm import decontamination
from rillmap.llm.decontamination import (
    find_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_long_text,
    generate_text,
)


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window_words):
    windows = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
            windows.setdefault(words[start : start + window_words], set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        spans = [
            (i, i + width)
            for width in set(map(len, windows))
            for i in range(len(words) - width + 1)
        ]
        hits = [(start, end) for start, end in spans if words[start:end] in windows]
        covered = sorted({pos for hit in hits for pos in range(*hit)})
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        matched_ids = {
            item_id for start, end in hits for item_id in windows[words[start:end]]
        } - {None}
        yield doc_id, len(words), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], sorted(matched_ids)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id STRING, text STRING")


@given(hashes=st.lists(st.integers(0, 3), max_size=20), span=st.integers(1, 6))
def test_winnow_selects_rightmost_min_hash_per_window(hashes, span):
    starts = range(len(hashes) - span + 1)
    expected = [
        min(range(start, start + span), key=lambda pos: (hashes[pos], -pos))
        for start in starts
    ]
    assert winnow(np.array(hashes, np.uint64), span).tolist() == expected


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("window_words", "vocabulary", "filter_cells"),
    [(10, 3, 2**21), (5, 6, 1), (1, 400, 4)],
)
def test_overlap_matches_brute_force(
    spark, monkeypatch, window_words, vocabulary, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(window_words)
    items = [
        (f"item-{n}", generate_text(rng, rng.randint(window_words - 1, 18), vocabulary))
        for n in range(15)
    ]
    texts = [generate_text(rng, rng.randint(0, 60), vocabulary) for _ in range(200)]
    expected = list(brute_force_contamination(enumerate(texts), items, window_words))
    assert 20 < sum(bool(row[2]) for row in expected) < len(texts)
    assert_same_rows(
        find_benchmark_overlap(
            make_documents(spark, texts), make_benchmark(spark, items), window_words
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    question = "Which of the twelve made-up rivers is the longest, and why?"
    items = [
        ("q", question),
        ("q", question),
        ("none", None),
        ("marks", "?!"),
        ("short", "ÉCOLE école"),
        (None, "X"),
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_long_text()} {question.upper()}",
                " ".join(question.split()[:8]),
            ]
        )
    ]
    rows += [
        (None, question),
        (None, "clean"),
        (30, question),
        (30, question),
        (30, "clean"),
    ]
    ids, texts = zip(*rows)
    docs = make_documents(spark, texts, ids, clashing=True)
    expected = list(brute_force_contamination(rows, items, 10))
    assert_same_rows(
        find_benchmark_overlap(docs, make_benchmark(spark, items)), expected
    )

    clean_df = drop_contaminated(docs, make_benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, result in zip(rows, expected) if not result[2]],
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(rows)
