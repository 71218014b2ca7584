"""Compare SentencePiece token IDs and token counts with reference library output for unsegmented texts."""

import json
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from rillmap.llm import queries, segments
from rillmap.llm.corpus import SENTENCEPIECE_MODEL, WORD_TOKENIZER
from rillmap.llm.piece_model import SPACE_MARKER, Algorithm, PieceType, PieceModel
from rillmap.llm.pieces import PieceCodec, with_decoded_text, with_token_ids
from rillmap.llm.segments import tokenizer_path
from rillmap.llm.token_counts import TokenCounter, splits_at_spaces, with_token_counts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    make_documents,
    generate_long_text,
    read_sample_rows,
)

TOKENIZERS = [WORD_TOKENIZER, "byte_bpe_50k.json", SENTENCEPIECE_MODEL]
FRAGMENTS = [
    *"ab.'sA1é́Σ漢\U0001f9ea\n\t  　\x1f",
    " ",
    " ",
    " " * 7,
    SPACE_MARKER,
    "<0x41>",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


def read_tokenizer_bytes(name):
    return Path(tokenizer_path(name)).read_bytes()


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=read_tokenizer_bytes(name)).encode
    tokenizer = Tokenizer.from_buffer(read_tokenizer_bytes(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def make_unigram_model(
    byte_fallback, remove_extra_whitespaces, add_dummy_prefix=True, algorithm=1
):
    """Build a serialized SentencePiece model with a small synthetic vocabulary and scores."""
    words = [
        word.replace("_", SPACE_MARKER)
        for word in "_ a b . s ab ba _a _ab aab __ _b. é < > 0 x 4 1".split()
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (word, -2 - n * n % 31 / 16 - n / 1024, PieceType.NORMAL)
        for n, word in enumerate(words)
    ]
    serialized_pieces = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    normalizer = field(3, add_dummy_prefix) + field(4, remove_extra_whitespaces)
    return (
        serialized_pieces
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normalizer)
    )


@pytest.fixture(
    scope="module",
    params=[None, (True, False), (False, True), (True, True, False)],
    ids=str,
)
def model(request):
    content = (
        make_unigram_model(*request.param)
        if request.param
        else read_tokenizer_bytes(SENTENCEPIECE_MODEL)
    )
    return (
        PieceCodec(content),
        PieceModel.parse(content).tokenizer(),
        SentencePieceProcessor(model_proto=content),
    )


@settings(max_examples=400)
@given(texts=TEXTS)
def test_encoding_and_decoding_match_sentencepiece(model, texts):
    codec, tokenizer, reference = model
    ids, _, has_parity = codec.encode(to_binary_array(texts)).flatten()
    assert all(has_parity.to_pylist())
    assert (
        ids.to_pylist()
        == reference.encode(texts)
        == [encoding.ids for encoding in tokenizer.encode_batch(texts)]
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_encoding_matches_sentencepiece_for_all_pieces_and_repeated_spaces(model):
    codec, _, reference = model
    texts = [
        *map(reference.id_to_piece, range(len(reference))),
        *(f"a{' ' * count}b" for count in range(70)),
    ]
    assert codec.encode(to_binary_array(texts)).field(
        "token_ids"
    ).to_pylist() == reference.encode(texts)


def test_parses_model_settings_and_full_vocabulary():
    parsed = PieceModel.parse(read_tokenizer_bytes(SENTENCEPIECE_MODEL))
    reference = SentencePieceProcessor(
        model_proto=read_tokenizer_bytes(SENTENCEPIECE_MODEL)
    )
    assert (parsed.algorithm, parsed.byte_fallback, parsed.splits_at_spaces) == (
        Algorithm.BPE,
        True,
        True,
    )
    expected = [
        (reference.id_to_piece(n), reference.get_score(n))
        for n in range(len(reference))
    ]
    assert [(piece.text, piece.score) for piece in parsed.pieces] == expected
    assert (
        parsed.tokenizer().decode(reference.encode(EDGE_CASE_TEXTS[8]))
        == EDGE_CASE_TEXTS[8]
    )


@pytest.mark.parametrize(
    "content",
    [b"", b"\x0a\x7f", b"\xff" * 20, make_unigram_model(False, False, algorithm=3)],
)
def test_rejects_malformed_or_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_parity_is_false_when_libraries_encode_a_word_differently(monkeypatch):
    tokenizer = PieceModel.parse(make_unigram_model(True, False)).tokenizer()
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), tokenizer.normalizer]
    )
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: tokenizer)
    encoded = PieceCodec(make_unigram_model(True, False)).encode(
        to_binary_array(["a b", "a B a", ""])
    )
    assert encoded.field("has_parity").to_pylist() == [True, False, True]


def test_parity_is_false_when_segmentation_changes_token_ids(monkeypatch):
    # Disable the guard so the text is split after a space marker, in the middle of a piece.
    monkeypatch.setattr(segments, "_BEFORE_END_OF_WIDE_SPACE", ())
    texts = ["a b", f"a{SPACE_MARKER} 1", ""]
    ids, _, has_parity = (
        PieceCodec(read_tokenizer_bytes(SENTENCEPIECE_MODEL))
        .encode(to_binary_array(texts))
        .flatten()
    )
    matches = [
        token_ids == library_encoder(SENTENCEPIECE_MODEL)(text)
        for token_ids, text in zip(ids.to_pylist(), texts)
    ]
    assert matches == [True, False, True]
    assert has_parity.to_pylist() == matches


def test_encodes_and_decodes_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        "twice",
        "twice",
        f"a{SPACE_MARKER}b",
    ]
    path = tokenizer_path(SENTENCEPIECE_MODEL)
    docs = make_documents(spark, texts, [None] * len(texts), clashing=True)
    encoded = with_token_ids(docs.withColumn("token_ids", lit("old")), path)
    assert encoded.columns == [*docs.columns, "token_ids", "round_trip", "has_parity"]
    result = with_decoded_text(encoded, path, text_column="decoded")
    expected = [
        (
            text,
            library_encoder(SENTENCEPIECE_MODEL)(text or ""),
            text != texts[-1],
            (text or "").replace(SPACE_MARKER, " "),
            True,
        )
        for text in texts
    ]
    assert_same_rows(
        result.select("text", "token_ids", "round_trip", "decoded", "has_parity"),
        expected,
    )


def test_decodes_edge_case_token_ids(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([None],), ([10**10],), ([3 + 0xE2],)],
        "token_ids ARRAY<BIGINT>",
    )
    unknown = " \N{DOUBLE QUESTION MARK} "
    decoded = [
        row.text
        for row in with_decoded_text(
            token_ids_df, tokenizer_path(SENTENCEPIECE_MODEL)
        ).collect()
    ]
    assert decoded == ["", "", "", unknown, unknown, "\N{REPLACEMENT CHARACTER}"]


@pytest.fixture(scope="module", params=TOKENIZERS)
def counter(request):
    return TokenCounter(
        read_tokenizer_bytes(request.param), request.param.endswith(".json")
    ), library_encoder(request.param)


@settings(max_examples=400)
@given(texts=TEXTS)
def test_segmented_token_counts_match_full_text_counts(counter, texts):
    assert counter[0].count(to_binary_array(texts)).to_pylist() == [
        len(counter[1](text)) for text in texts
    ]


def test_segments_text_only_for_tokenizers_that_split_at_spaces():
    assert all(
        splits_at_spaces(json.loads(read_tokenizer_bytes(name)))
        for name in TOKENIZERS[:2]
    )
    tokenizer = PieceModel.parse(make_unigram_model(True, False)).tokenizer()
    assert not splits_at_spaces(json.loads(tokenizer.to_str()))
    counts = TokenCounter(tokenizer.to_str().encode(), True).count(
        to_binary_array(["ab a  b"])
    )
    assert counts.to_pylist() == [len(tokenizer.encode("ab a  b"))]


def test_long_text_is_encoded_in_bounded_batches_even_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 100)
    batch_sizes = []

    def fake_encode(batch):
        batch_sizes.append(sum(map(len, batch)))
        return pa.array(map(len, batch), pa.int32())

    text = " ".join(map(str, range(200_000)))
    encoder = segments.CachedSegmentEncoder(fake_encode)
    for _ in range(2):
        assert sum(
            encoder.look_up(
                segments.word_segments(to_binary_array([text]))[0]
            ).to_pylist()
        ) == len(text)
    assert max(batch_sizes) < segments.ENCODING_BYTES + 10


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_tokens_in_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), "twice", "twice"]
    docs = make_documents(spark, texts, [None] * len(texts), clashing=True).withColumn(
        "n_tokens", lit("old")
    )
    result = with_token_counts(docs, tokenizer_path(name))
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("text", "n_tokens"),
        [(text, len(library_encoder(name)(text or ""))) for text in texts],
    )


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'6120FF62' AS STRING) AS text")
    encoded = with_token_ids(
        with_token_counts(docs, tokenizer_path(WORD_TOKENIZER)),
        tokenizer_path(SENTENCEPIECE_MODEL),
    )
    expected = (
        len(library_encoder(WORD_TOKENIZER)("a �b")),
        library_encoder(SENTENCEPIECE_MODEL)("a �b"),
        False,
    )
    assert encoded.drop("text", "has_parity").first() == expected


def test_queries_match_reference_libraries_on_sample_data(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(sample_folder, "documents")
    }
    ids_by_doc = {
        doc_id: library_encoder(SENTENCEPIECE_MODEL)(text)
        for doc_id, text in texts.items()
    }
    assert_same_rows(
        queries.piece_encoding(spark, sample_folder),
        [(doc_id, len(ids), ids, True, True) for doc_id, ids in ids_by_doc.items()],
    )
    counts = {
        doc_id: len(library_encoder(WORD_TOKENIZER)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample_folder), expected)
