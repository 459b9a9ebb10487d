"""Check queries with exact expected results against Python reference implementations on the sample tables."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from refinery.llm import queries
from tests.llm.support import (
    reference_components,
    near_pairs,
    reference_fingerprint,
    reference_token_ids,
    tiktoken_encoding,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_token_files(spark, folder, texts):
    encoded = [reference_token_ids(text) for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = zip(
        texts,
        offsets,
        map(len, encoded),
        (zlib.crc32(pack_ids(ids)) for ids in encoded),
    )
    assert_same_rows(queries.arrow_token_files(spark, folder), expected)


def test_packed_pieces(spark, folder, texts):
    encoded = {doc_id: reference_token_ids(text) for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, folder).collect()
    n_tokens = sum(map(len, encoded.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(encoded[piece.doc_id][piece.start :][: piece.length])
        )


def test_byte_bpe_round_trip(spark, folder, texts):
    encoded = tiktoken_encoding(
        queries.vocabulary_path(queries.RANK_FILE)
    ).encode_ordinary_batch(list(texts.values()))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, folder), expected)


def test_simhash_groups(spark, folder, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_components(
        fingerprints.values(), near_pairs(set(fingerprints.values()), 4)
    )
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id, other_fp in fingerprints.items()
                if other_fp in groups[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, folder), expected)


def test_nearest_neighbours(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()))
    )
    ground_truth = {
        query_id: sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: -vectors[query_id] @ vectors[vec_id],
        )[:20]
        for query_id in vectors
        if query_id % 20 == 0
    }
    actual = queries.nearest_neighbours(spark, folder).collect()
    assert len(actual) == 20 * len(ground_truth)
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12)
        for row in actual
    )
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in actual]) >= 0.9
