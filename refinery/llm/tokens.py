"""Token id serialization, and tokenization with the `tokenizers` library.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. This format passes to Python
without conversion and works with Spark's built-in `substring`, `crc32` and `sha2`.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from refinery.llm.batches import sizes_to_offsets, get_bytes_and_offsets, from_bytes
from refinery.llm.words import WordCache, split_words, word_end_mask

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
WORDS_PER_CALL = 64
# Cache misses dominate tokenization cost, so this word cache is larger than those used elsewhere.
MEMO_BYTES = 96 * 2**20

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize `token_ids` into one binary value per segment delimited by `offsets`."""
    return from_bytes(
        token_ids.astype(ID_TYPE, copy=False).view(np.uint8),
        offsets * ID_BYTES,
        pa.binary(),
    )


def binary_to_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into token ids and offsets. The inverse of `ids_to_binary`."""
    data, offsets = get_bytes_and_offsets(column)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"token ids take {ID_BYTES} bytes each")
    return data.view(ID_TYPE), offsets // ID_BYTES


def make_word_cached_encoder(
    encode_texts: Callable[[list[str]], Iterable[list[int]]], token_sizes: np.ndarray
) -> Encoder:
    """Build a text encoder that caches token ids per word, so `encode_texts` runs only on cache misses.

    Byte-level BPE pre-tokens never extend from a non-whitespace character into whitespace, so a text's ids are exactly
    the concatenation of its words' ids. Uncached words are concatenated to reduce the number of calls, and the output
    is split back into words using `token_sizes`, the length of each token in bytes.
    """

    def encode_words(words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~word_end_mask(data)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        chunks = from_bytes(data, offsets[is_chunk_boundary], pa.string()).to_pylist()
        token_ids = np.fromiter(chain.from_iterable(encode_texts(chunks)), ID_TYPE)
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(token_sizes[token_ids]), offsets).astype(
                np.int32
            ),
            token_ids,
        )

    cache = WordCache(encode_words, MEMO_BYTES)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = split_words(texts)
        encoded = cache(words)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    return encode


class DocumentTokenizer:
    """Byte-level tokenizer loaded from a `tokenizers` JSON file. Appends `end_id` to each text.

    The file is read on the driver and broadcast, so executors do not need a copy. No other special tokens are added.
    Special tokens that appear in the input map to their ids, or are encoded as plain text if `specials_as_text` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int = 0,
        specials_as_text: bool = False,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        added_tokens = config["added_tokens"]
        spans_words = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
        if (
            config["normalizer"]
            or spans_words
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that takes texts as they are"
            )
        self.end_id = end_id
        self.highest_id = max(
            end_id,
            *config["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
        )
        self._specials_as_text = specials_as_text
        self._definition = spark.sparkContext.broadcast(definition)

    def encoder(self) -> Encoder:
        """Build an executor-side function that encodes texts into a flat token id array and per-text offsets."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = self._specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens use one character per byte; added tokens are literal text, so use their UTF-8 length.
        token_sizes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.highest_id + 1)
            ]
        )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(added_token.content.encode())
        encode_batch = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        encode_texts = make_word_cached_encoder(
            lambda texts: (encoding.ids for encoding in encode_batch(texts)),
            token_sizes,
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            token_ids, offsets = encode_texts(texts)
            return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode
