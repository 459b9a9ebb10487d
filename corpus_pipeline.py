"""Build training sequences from raw documents: filter by toxicity and language, deduplicate, then pack.

Each stage takes a Spark session, the previous stage's output, and the directory of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from refinery.llm.batches import filter_by_annotations
from refinery.llm.folds import training_rows
from refinery.llm.languages import fit_language_model, is_accepted
from refinery.llm.packing import pack_documents
from refinery.llm.queries import (
    MAX_BIT_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    corpus_tokenizer,
    read_table,
)
from refinery.llm.simhash import drop_near_duplicates
from refinery.llm.toxicity import fit_toxicity
from refinery.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `labels` table in `sf_dir` and drop documents predicted to be toxic.

    The full text is scored. Null and empty texts are kept. If the labels provide no training signal (e.g. an empty
    table), all documents are kept. Duplicate rows are kept or dropped together. All input columns are preserved,
    regardless of their names.
    """
    model = fit_toxicity(docs, training_rows(read_table(spark, sf_dir, "labels")))
    return filter_by_annotations(docs, model.score, col("predicted") == 0)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the `lang` column and drop documents it cannot confidently classify.

    Predictions use the full text, never the document's own `lang`, which may be null. Texts that are null or contain
    no letters are dropped. If no language can be learned (e.g. an empty table), all other texts are kept. Duplicate
    rows are kept or dropped together. All input columns are preserved, regardless of their names.
    """
    model = fit_language_model(training_rows(docs))
    return (
        filter_by_annotations(docs, model.identify, is_accepted())
        if model.languages
        else docs.filter(docs.text.rlike(r"\p{L}"))
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    The full text is compared. Null, empty and blank texts form one cluster, and duplicate rows collapse to one. All
    input columns are preserved, regardless of their names. Empty input produces empty output.
    """
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_BIT_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk with its token IDs and their checksum.

    A null or empty text yields only the end-of-text token, long texts span multiple sequences, and duplicate rows
    are packed separately. Only `doc_id` and `text` are read. Empty input produces no chunks.
    """
    chunks = pack_documents(docs, corpus_tokenizer(spark), capacity=SEQUENCE_LENGTH)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
