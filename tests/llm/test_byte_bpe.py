from __future__ import annotations

import base64
import random
import unicodedata

import pytest

from refinery.llm.byte_bpe import ByteBpe, read_ranked_tokens
from refinery.llm.queries import RANK_FILE, vocabulary_path
from refinery.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tiktoken_encoding,
    unpack_ids,
    with_conflicting_columns,
)


def write_ranks(path, tokens) -> str:
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def assert_round_trip(spark, path: str, texts: list[str | None]) -> None:
    codec = ByteBpe(spark, path)
    encoding = tiktoken_encoding(path)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]), "ids", "decoded"
    )
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert unpack_ids(row.ids) == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encoding_matches_tiktoken_and_round_trips(spark):
    path = vocabulary_path(RANK_FILE)
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs")
    ]
    tokens = [token.decode(errors="ignore") for token in read_ranked_tokens(path)]
    chars_in_context = " ".join(
        f"a{char}'s {char}{char} 1" for char in characters[:13000]
    )
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(0, 20_000), chars_in_context]
    texts += [
        "".join(rng.choices(population, k=2000))
        for population in (characters, tokens, " \n\t'sa1.é\xa0")
    ]
    assert_round_trip(spark, path, texts)


def test_token_unreachable_by_merges_only_matches_whole_pre_token(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"abc"]
    assert_round_trip(
        spark,
        write_ranks(tmp_path / "ranks", tokens),
        ["abc", "abcd", "aaa", "aaaaa.abc"],
    )


def test_handles_null_ids_and_empty_input(spark):
    codec = ByteBpe(spark, vocabulary_path(RANK_FILE))
    assert (
        codec.decode(create_local_df(spark, [(None,)], "ids binary")).first().decoded
        == b""
    )
    assert codec.decode(codec.encode(create_documents_df(spark, []))).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    with pytest.raises(ValueError, match="single bytes"):
        read_ranked_tokens(write_ranks(tmp_path / "ranks", [b"a", b"b"]))
