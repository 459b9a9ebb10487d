"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from functools import cache
from itertools import combinations

import duckdb
import numpy as np
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from refinery.llm.byte_bpe import SPLIT_PATTERN, read_ranked_tokens
from refinery.llm.queries import TOKENIZER_FILE, vocabulary_path
from refinery.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's   THEY'LL  go \nhome ,  12 345!\r\n\r\n  ",
    "!!! ! !",
    "Größe İstanbul ΣΟΦΟΣ 日本語のテキスト。 😀‍😀 é \x00\x1c \x85 end",
    "before <|endoftext|> after",
    "x" * 3000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ne ri to ku la me so"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (n % 9 == 8 or n == n_words - 1) for n, word in enumerate(words)
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with those an operator uses."""
    return df.withColumns(
        {name: lit("theirs") for name in (*names, "_found", "odd.name")}
    )


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))


def reference_token_ids(text: str | None) -> list[int]:
    """Return a document's expected token IDs by encoding its full text in a single tokenizer call."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def tiktoken_encoding(path: str) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(read_ranked_tokens(path))}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def run_statement(sql: str, folder: str, table: str) -> list[tuple]:
    path = f"{folder}/{table}.parquet"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path}{'/*.parquet' * os.path.isdir(path)}'"
        )
        return connection.sql(sql).fetchall()
