"""Per-text token counting. Only lengths are kept from the tokenizer output, so no per-text token list is assembled."""

import json
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillmap.llm import segments
from rillmap.llm.arrays import list_sums
from rillmap.llm.piece_model import PieceModel
from rillmap.llm.tasks import map_values, encode_utf8

# Pre-tokenizer patterns that always split between words: the byte-level pattern and a variant that drops whitespace.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Normalizers whose effect on a word does not depend on the surrounding words.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column using a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    No special tokens are added, and truncation and padding are disabled. Special token strings in the text get the
    library's default handling. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    if not tokenizer_file.endswith((".json", ".model")):
        raise ValueError(
            f"a tokenizer file ends in .json or .model, unlike {tokenizer_file}"
        )
    spark = docs.sparkSession
    count_fn = partial(
        _count_tokens,
        segments.broadcast_file(spark, tokenizer_file),
        tokenizer_file.endswith(".json"),
    )
    return docs.withColumn(
        "n_tokens", map_values(spark, count_fn, encode_utf8(text_column), "BIGINT")
    )


class TokenCounter:
    """Counts tokens per word if the tokenizer is known to encode words independently, and per text otherwise."""

    def __init__(self, content: bytes, is_json: bool) -> None:
        if is_json:
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
            split_by_word = splits_at_spaces(json.loads(content))
            prefix = b""
        else:
            processor = SentencePieceProcessor(model_proto=content)

            def encode(parts: list[str]) -> list:
                return processor.encode([part[1:] for part in parts], num_threads=1)

            split_by_word = PieceModel.parse(content).splits_at_spaces
            prefix = b" "
        self._cut = partial(
            segments.word_segments if split_by_word else segments.whole_segments,
            prefix=prefix,
        )
        self._memo = segments.CachedSegmentEncoder(
            lambda parts: pa.array(map(len, encode(parts)), pa.int32())
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each binary text."""
        parts, offsets = self._cut(texts)
        return pa.array(
            list_sums(self._memo.look_up(parts).to_numpy(), offsets), pa.int64()
        )


def splits_at_spaces(config: dict) -> bool:
    """Check from a tokenizer's JSON config whether encoding word by word matches encoding the whole text."""
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if first.get("type") == "ByteLevel":
        splits_words = first.get("use_regex", True)
    elif first.get("type") == "Split":
        keeps_matches = first["behavior"] == "Isolated" or (
            first["behavior"],
            first["invert"],
        ) == ("Removed", True)
        splits_words = keeps_matches and first["pattern"].get("Regex") in _WORD_PATTERNS
    else:
        splits_words = first.get("type") in (
            "Whitespace",
            "WhitespaceSplit",
            "BertPreTokenizer",
        )
    return (
        splits_words
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
    )


_get_token_counter = lru_cache(maxsize=1)(TokenCounter)


def _count_tokens(content: Broadcast, is_json: bool, texts: pa.Array) -> pa.Array:
    segments.use_threads(1)
    return segments.map_balanced_batches(
        _get_token_counter(content.value, is_json).count, texts
    )
