from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from refinery.llm.packing import (
    BestFitPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from refinery.llm.queries import corpus_tokenizer
from refinery.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    unpack_ids,
    with_conflicting_columns,
)

CAPACITY = 96
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 5000),
            *(generate_text(n, n % 47) for n in range(400)),
        ]
    )
)
EDGE_CASE_ROWS = [(None, "no id"), (-1, "twice"), (-1, "twice")]


@pytest.fixture(scope="module")
def packed(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*TEXTS.items(), *EDGE_CASE_ROWS]),
        "start",
        "offset",
        "is_leftover",
    )
    return pack_documents(
        docs, corpus_tokenizer(spark), capacity=CAPACITY, open_windows=16
    )


def test_packer_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(capacity=10, max_open=2)
    closed_windows = [
        packer.place(Piece(size, 0, size, b"", size)) for size in (6, 7, 2, 8, 4, 10)
    ]
    assert [
        window and [piece.length for piece in window.pieces]
        for window in closed_windows
    ] == [
        *[None] * 3,
        [7, 2],
        [6, 4],
        [10],
    ]
    assert [window.room for window in packer.open] == [2]


def test_each_token_is_packed_exactly_once(packed):
    actual = Counter(
        (row.doc_id, row.doc_tokens, row.start + position, token_id)
        for row in packed.collect()
        for position, token_id in enumerate(unpack_ids(row.ids))
    )
    encoded = [
        (doc_id, reference_token_ids(text))
        for doc_id, text in [*TEXTS.items(), *EDGE_CASE_ROWS]
    ]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )


def test_sequences_are_contiguous_and_within_capacity(packed):
    sequences = defaultdict(list)
    for row in packed.orderBy("offset").collect():
        assert row.length == len(unpack_ids(row.ids)) > 0
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and size <= CAPACITY


def test_default_window_count_keeps_padding_low(spark):
    pieces_df = pack_documents(
        create_documents_df(spark, list(TEXTS.items()) * 5),
        corpus_tokenizer(spark),
        capacity=CAPACITY,
    )
    sizes = [
        size for _, size in pieces_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert sum(sizes) > 0.97 * CAPACITY * len(sizes)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    token_5 = (5).to_bytes(4, "little")
    token_6 = (6).to_bytes(4, "little")
    rows = [(1, 1, 2, 8, token_6 * 2), (1, 0, 1, 7, token_5), (2, 0, 4, 9, token_5 * 4)]
    pieces_df = create_local_df(
        spark,
        rows,
        "sequence_id long, offset long, length long, doc_id long, ids binary",
    )
    actual = (
        assemble_sequences(pieces_df, capacity=6, pad_id=300)
        .orderBy("sequence_id")
        .collect()
    )
    assert [(row.doc_ids, unpack_ids(row.ids)) for row in actual] == [
        ([7, 8], [5, 6, 6, 300, 300, 300]),
        ([9], [5] * 4),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        create_documents_df(spark, []), corpus_tokenizer(spark)
    ).isEmpty()
