"""End-to-end pipeline tests and held-out accuracy checks for the model-based queries."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from refinery.llm import queries
from refinery.session import create_local_df, materialize
from tests.llm.support import (
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, lang string"
OTHER_SYLLABLES = "sch ung ei ß ach"


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (
            n,
            generate_text(n, 60) if n % 2 else generate_text(n, 60, OTHER_SYLLABLES),
            "ba"[n % 2],
        )
        for n in range(120)
    ]
    clean += [
        (120, generate_text(120, 20_000), None),
        (None, generate_text(121, 60), None),
    ]
    # Synthetic text with an injected insult.
    toxic = [
        (n, f"{generate_text(n, 30)} You nitwit. {generate_text(-n, 30)}", "a")
        for n in range(200, 240)
    ]
    non_alphabetic = [(300, None, "a"), (301, "", None), (302, "12 34", "b")]
    duplicates = [
        clean[5],
        (400, clean[7][1].upper(), "a"),
        (401, f"{clean[120][1]} bane", "a"),
    ]
    labels = [*((n, 0) for n in range(100)), *((n, 1) for n in range(200, 230))]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rows = clean + toxic + non_alphabetic + duplicates
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA).coalesce(2),
        "score",
        "predicted",
        "lang_pred",
        "ids",
    )
    columns = docs.columns
    expected_by_stage = [clean + non_alphabetic + duplicates, clean + duplicates, clean]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        assert_same_rows(
            docs.select(columns[:4]), [(*row, "theirs") for row in expected]
        )

    pieces = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    token_ids = {doc_id: reference_token_ids(text) for doc_id, text, _ in clean}
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.language_mixtures, "documents", "lang_pred = lang", 0.97),
    ],
)
def test_accuracy_on_held_out_sample_documents(
    spark, data_root, query, table, is_right, least
):
    data_dir = f"{data_root}/sf0.01"
    predictions = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    predictions = predictions.select(
        "doc_id", "held_out", expr(is_right).alias("is_right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert np.mean([row.is_right for row in predictions if row.held_out]) >= least
