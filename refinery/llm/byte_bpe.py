"""Byte-level BPE tokenizer loaded from a rank file and backed by SentencePiece.

SentencePiece operates on characters and always merges the adjacent pair whose merged piece scores highest. Mapping
each byte to one character and using the negative rank as the score reproduces the rank file's merge order. The model
is therefore serialized directly from the vocabulary, with no training.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from refinery.llm.batches import (
    Columns,
    annotate,
    get_bytes_and_offsets,
    from_bytes,
    sanitize_text,
)
from refinery.llm.tokens import ids_to_binary, binary_to_ids, make_word_cached_encoder

# Pre-tokenization pattern the rank files assume: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b. None of these characters is special to SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Encodes and decodes text using a rank file with one base64 token and its rank per line.

    Both operations are row-wise and need no shuffle. They preserve other columns and duplicate rows, overwrite the
    output column if it exists, and return an empty DataFrame for empty input.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self._model = spark.sparkContext.broadcast(
            serialize_model(read_ranked_tokens(rank_file))
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the token `ids` of each text, without truncation or special tokens. Null or empty text yields no ids.

        If a merge applies at several positions, the leftmost is merged first.
        """
        return annotate(docs, sanitize_text(text_col), "ids binary", self._encoder)

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Decode token ids into a binary `decoded` column. Null is treated as empty; out-of-vocabulary ids raise."""
        return annotate(
            df, coalesce(ids_col, lit(b"")), "decoded binary", self._decoder
        )

    def _load(self) -> tuple[SentencePieceProcessor, list[str]]:
        processor = SentencePieceProcessor(model_proto=self._model.value)
        return processor, processor.id_to_piece(list(range(processor.unk_id())))

    def _encoder(self) -> Callable[[pa.Array], Columns]:
        processor, pieces = self._load()
        # A pre-token found in the vocabulary encodes to a single token, even if no merge sequence produces it.
        piece_to_ids = {piece: [rank] for rank, piece in enumerate(pieces)}
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall

        def encode_texts(texts: list[str]) -> Iterator[list[int]]:
            pre_tokens = [
                _bytes_to_chars(pre_token.encode())
                for text in texts
                for pre_token in pre_tokenize(text)
            ]
            return map(
                piece_to_ids.get,
                pre_tokens,
                processor.encode(pre_tokens, num_threads=1),
            )

        encode = make_word_cached_encoder(
            encode_texts, np.array([len(piece) for piece in pieces])
        )
        return lambda texts: [ids_to_binary(*encode(texts))]

    def _decoder(self) -> Callable[[pa.Array], Columns]:
        tokens = pa.array(
            [
                piece.translate(_CHAR_TO_BYTE).encode("latin-1")
                for piece in self._load()[1]
            ]
        )

        def decode(column: pa.Array) -> Columns:
            ids, id_offsets = binary_to_ids(column)
            data, token_offsets = get_bytes_and_offsets(tokens.take(ids))
            return [from_bytes(data, token_offsets[id_offsets], pa.binary())]

        return decode


def read_ranked_tokens(path: str) -> list[bytes]:
    """Read tokens in rank order. Ranks must be contiguous from 0, and all 256 single-byte tokens must be present."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if (
        tokens.keys() != set(range(len(tokens)))
        or sum(len(token) == 1 for token in set(tokens.values())) != 256
    ):
        raise ValueError(f"{path} lacks some ranks or single bytes")
    return [tokens[rank] for rank in range(len(tokens))]


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece BPE model with normalization disabled. Token ids are indices into `tokens`."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    # The format requires an unknown piece. It is never emitted because every byte is in the vocabulary.
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    normalizer = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(option, 0) for option in disabled_options
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer)
    )


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
