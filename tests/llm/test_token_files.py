from __future__ import annotations

import shutil
from itertools import accumulate

import pyarrow as pa
import pytest

from refinery.llm.queries import corpus_tokenizer
from refinery.llm.token_files import TokenSequences, read_token_files, write_token_files
from refinery.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    unpack_ids,
    with_conflicting_columns,
)

LONG_TEXT = " lengthy" * 300_000
ROWS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, "twice")] * 2,
    (21, LONG_TEXT),
    *((30 + n, generate_text(n, 5 * n)) for n in range(30)),
]
SEQUENCE_LENGTH = 64


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    return [reference_token_ids(text) for _, text in ROWS]


@pytest.fixture(
    scope="module", params=[2**27, 100], ids=["one shard a task", "small shards"]
)
def folder(request, spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "a corpus"
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS[::-1]), "origin", "text_hash", "ids"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"},
    ):
        write_options = {
            "sequence_length": SEQUENCE_LENGTH,
            "shard_tokens": request.param,
        }
        write_token_files(
            docs, str(output_dir), corpus_tokenizer(spark), **write_options
        )
    return output_dir


def test_round_trip_preserves_documents_and_order_despite_orphaned_shard(
    spark, folder, expected
):
    shutil.copy(
        next(folder.glob("*.arrows")), folder / "tokens-000000-0000-lost.arrows"
    )
    actual = read_token_files(spark, str(folder)).collect()
    offsets = accumulate(map(len, expected), initial=0)
    actual.sort(key=lambda row: row.start)
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_ids(row.ids)) for row in actual
    ] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(ROWS, offsets, expected)
    ]


def test_sequences_support_zero_copy_random_access(folder, expected):
    sequences = TokenSequences(str(folder))
    allocated_before = pa.total_allocated_bytes()
    rows = [sequences[index] for index in reversed(range(len(sequences)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == SEQUENCE_LENGTH and not ids.flags.owndata
        for ids, mask in rows
    )
    unpadded = [ids[mask.to_numpy(zero_copy_only=False)].tolist() for ids, mask in rows]
    assert [token_id for ids in unpadded for token_id in ids] == [
        token_id for ids in expected for token_id in ids
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_shards_are_arrow_ipc_streams_of_fixed_size_lists(folder):
    schema = pa.ipc.open_stream(next(folder.glob("*.arrows"))).schema
    assert schema.types[:2] == [
        pa.list_(pa.uint16(), SEQUENCE_LENGTH),
        pa.list_(pa.bool_(), SEQUENCE_LENGTH),
    ]


def test_empty_input_writes_empty_corpus_that_is_not_overwritten(spark, tmp_path):
    args = create_documents_df(spark, []), str(tmp_path), corpus_tokenizer(spark)
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not len(
        TokenSequences(str(tmp_path))
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
