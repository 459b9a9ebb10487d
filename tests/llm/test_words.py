from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, when

from refinery.llm import words
from refinery.llm.batches import (
    annotate,
    filter_by_annotations,
    slice_by_bytes,
    sanitize_text,
)
from refinery.llm.queries import corpus_tokenizer, vocabulary_path
from refinery.llm.tokens import DocumentTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [*" \t\n\r\x1c\x85\xa0 ᠎  　»”'sé1.a", "'ll", "  ", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text(max_size=8),
    min_size=1,
)


@pytest.fixture(scope="module")
def encode(spark):
    return corpus_tokenizer(spark).encoder()


@given(TEXTS)
@settings(deadline=None)
def test_split_words_is_lossless(texts):
    tokens, offsets = words.split_words(pa.array(["skipped", *texts])[1:])
    assert [
        "".join(tokens[start:end].to_pylist()) for start, end in pairwise(offsets)
    ] == texts


@given(TEXTS)
@settings(deadline=None, max_examples=200)
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    ids, offsets = encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        DocumentTokenizer(spark, vocabulary_path("word_bpe_49k.json"))


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    computed_words = []
    cache = words.WordCache(
        lambda misses: computed_words.extend(misses.to_pylist())
        or pc.utf8_length(misses)
    )
    assert cache(pa.array(["ab", "c", "ab"])).to_pylist() == [2, 1, 2]
    assert cache(pa.array(["c", "def"])).to_pylist() == [1, 3]
    assert computed_words.count("c") == 1
    monkeypatch.setattr(words, "MEMO_BYTES", 0)
    assert cache(pa.array(["def", "c"])).to_pylist() == [3, 1]
    assert computed_words.count("c") == 2


@given(
    st.lists(st.lists(st.text("ab é", max_size=3) | st.text(min_size=40), max_size=30)),
    st.sampled_from([1, 2000]),
)
@settings(deadline=None)
def test_word_cache_handles_hash_collisions(batches, max_bytes):
    cache = words.WordCache(pc.utf8_reverse, max_bytes)
    for batch in batches * 2:
        assert cache(pa.array(batch, pa.string())).to_pylist() == [
            word[::-1] for word in batch
        ]


def test_slice_by_bytes_limits_size_without_splitting_values():
    values = pa.array(["aaa", "bbb", "c" * 20, "", "d"])
    assert [values[part].to_pylist() for part in slice_by_bytes(values, 5)] == [
        ["aaa", "bbb"],
        ["c" * 20],
        ["", "d"],
    ]
    assert slice_by_bytes(values[:0]) == []


def test_filter_by_annotations_evaluates_udf_once_and_preserves_columns(spark):
    def annotate_length(df):
        return annotate(
            df,
            sanitize_text("text"),
            "size int",
            lambda: lambda texts: [pc.utf8_length(texts)],
        )

    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), "size", "original"
    )
    invalid_utf8_df = docs.withColumn(
        "text", when(col("doc_id") == 0, expr("string(x'61ff62')")).otherwise(docs.text)
    )
    filtered_df = filter_by_annotations(
        invalid_utf8_df, annotate_length, col("size") == 3
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.select("doc_id", "size").collect()) == [
        (0, "theirs"),
        (3, "theirs"),
    ]
