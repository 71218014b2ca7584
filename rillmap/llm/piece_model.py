"""Parse a SentencePiece model file and convert it to a `tokenizers.Tokenizer`."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers of the model's protocol buffer messages.
_MODEL_FIELDS = {"pieces": 1, "trainer": 2, "normalizer": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {
    "algorithm": 3,
    "marker_is_suffix": 24,
    "byte_fallback": 35,
    "unknown_surface": 44,
}
_NORMALIZER_FIELDS = {
    "character_map": 2,
    "adds_prefix": 3,
    "collapses_spaces": 4,
    "marks_spaces": 5,
}

_VARINT, _DELIMITED = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


class Algorithm(IntEnum):
    """The model's subword segmentation algorithm."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a `.model` file. Reject word and character models, and models without prefix space markers."""
        model = _parse_message(content, _MODEL_FIELDS)
        entries = (
            _parse_singular_fields(entry, _PIECE_FIELDS) for entry in model["pieces"]
        )
        pieces = tuple(
            Piece(
                entry["text"].decode(),
                *struct.unpack("<f", entry.get("score", bytes(4))),
                PieceType(entry.get("kind", 1)),
            )
            for entry in entries
        )
        trainer = _parse_singular_fields(b"".join(model["trainer"]), _TRAINER_FIELDS)
        normalizer = _parse_singular_fields(
            b"".join(model["normalizer"]), _NORMALIZER_FIELDS
        )
        if (
            not pieces
            or trainer.get("marker_is_suffix")
            or not normalizer.get("marks_spaces", True)
        ):
            raise ValueError(
                "a SentencePiece model must have pieces, and mark spaces in front of words"
            )
        return cls(
            pieces,
            Algorithm(trainer.get("algorithm", Algorithm.UNIGRAM)),
            bool(trainer.get("byte_fallback")),
            trainer.get(
                "unknown_surface", " \N{DOUBLE QUESTION MARK} ".encode()
            ).decode(),
            normalizer.get("character_map", b""),
            bool(normalizer.get("adds_prefix", True)),
            bool(normalizer.get("collapses_spaces", True)),
        )

    @property
    def splits_at_spaces(self) -> bool:
        """Whether encoding each word separately produces the same pieces as encoding the whole text."""
        return self.adds_prefix and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.UNKNOWN: self.unknown_surface,
            PieceType.CONTROL: "",
        }
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind == PieceType.BYTE
                else special_surfaces.get(
                    piece.kind, piece.text.replace(SPACE_MARKER, " ")
                ).encode()
            )
            for piece in self.pieces
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids. Save it with `Tokenizer.save` to use it elsewhere."""
        unk_id = [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)
        # Normalized text contains no spaces, so a leading space prevents special tokens from matching the input.
        special_types = (PieceType.UNKNOWN, PieceType.CONTROL, PieceType.UNUSED)
        tokens = [
            f" {piece.text}" if piece.kind in special_types else piece.text
            for piece in self.pieces
        ]
        tokenizer = (
            self._bpe(tokens, unk_id)
            if self.algorithm == Algorithm.BPE
            else self._unigram(tokens, unk_id)
        )
        tokenizer.normalizer = self._normalizer()
        steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Strip(" ", int(self.adds_prefix), 0)]
        )
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapses_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARKER)])

    def _unigram(self, tokens: list[str], unk_id: int) -> Tokenizer:
        scores = [
            piece.score if piece.kind == PieceType.NORMAL else 0.0
            for piece in self.pieces
        ]
        tokenizer = Tokenizer(
            models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)
        )
        if self.byte_fallback:
            # Split literal text such as "<0x41>" so that it is not encoded as a byte piece.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        return tokenizer

    def _bpe(self, tokens: list[str], unk_id: int) -> Tokenizer:
        """Build a BPE tokenizer, reconstructing the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ordered by descending score. SentencePiece breaks ties
        by taking the leftmost merge, which has the longest left part.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
            for piece in self.pieces
        ):
            raise ValueError(
                "BPE models with user-defined or unused pieces cannot be rebuilt exactly"
            )
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        return Tokenizer(
            models.BPE(
                vocab,
                merges,
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        )


def _parse_singular_fields(content: bytes, field_numbers: dict[str, int]) -> dict:
    return {
        name: values[-1]
        for name, values in _parse_message(content, field_numbers).items()
        if values
    }


def _parse_message(content: bytes, field_numbers: dict[str, int]) -> dict[str, list]:
    """Parse the named fields of a protocol buffer message into lists of integers or raw bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(content, offset)
        else:
            size, offset = (
                _read_varint(content, offset)
                if wire_type == _DELIMITED
                else (_FIXED_WIRE_TYPE_BYTES.get(wire_type), offset)
            )
            if size is None or offset + size > len(content):
                raise ValueError("this is no complete protocol buffer")
            value = content[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return {name: fields[field_number] for name, field_number in field_numbers.items()}


def _read_varint(content: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(content[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("this is no complete protocol buffer")
