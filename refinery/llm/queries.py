"""Queries that run the operators with production settings, given a SparkSession and a directory of Parquet tables.

Vocabularies are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2

from refinery.llm.byte_bpe import ByteBpe
from refinery.llm.folds import is_held_out, training_rows
from refinery.llm.languages import fit_language_model
from refinery.llm.line_quality import clean_lines
from refinery.llm.neighbours import build_index
from refinery.llm.packing import pack_documents
from refinery.llm.projection_forest import ForestSettings
from refinery.llm.pseudo_likelihood import fit_masked_model
from refinery.llm.simhash import near_duplicate_groups
from refinery.llm.token_files import read_token_files, write_token_files
from refinery.llm.tokens import ID_BYTES, DocumentTokenizer
from refinery.llm.toxicity import fit_toxicity
from refinery.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_site_rules
from refinery.session import create_local_df, create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_LENGTH = 1024
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
N_NEIGHBOURS = 20
QUERY_STRIDE = 20

# Crawl policy rules: (host, path prefix, verdict).
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_tokenizer(spark: SparkSession) -> DocumentTokenizer:
    return DocumentTokenizer(spark, vocabulary_path(TOKENIZER_FILE), end_id=0)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split's labels and score every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity(
        docs, training_rows(read_table(spark, sf_dir, "labels"))
    ).score(docs)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "worst_sentence",
    )


def arrow_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and return each document's position and checksum."""
    output_dir = create_scratch_dir(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, corpus_tokenizer(spark), sequence_length=SEQUENCE_LENGTH
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and matching rule. Pages that match no rule are allowed."""
    policy = build_site_rules(
        create_local_df(spark, SITE_RULES, "host string, path string, verdict string")
    )
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, policy).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a masked language model on the whole corpus and score each document's pseudo-likelihood."""
    docs = read_table(spark, sf_dir, "documents")
    return fit_masked_model(docs).score(docs)


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, repetition and line removal metrics, and whether it passes the quality filter."""
    return clean_lines(read_table(spark, sf_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_share",
        ),
    )


def language_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages with a model fitted on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = fit_language_model(training_rows(docs)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is a multiple of `QUERY_STRIDE`."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = build_index(
        vectors,
        create_scratch_dir(spark, "forest"),
        ForestSettings(n_neighbours=N_NEIGHBOURS),
    )
    return index.search(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual BPE vocabulary, and return digests of both results."""
    codec = ByteBpe(spark, vocabulary_path(RANK_FILE))
    encoded = codec.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")
    return codec.decode(encoded).select(
        "doc_id",
        expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the position and checksum of every piece."""
    pieces = pack_documents(
        read_table(spark, sf_dir, "documents"),
        corpus_tokenizer(spark),
        capacity=SEQUENCE_LENGTH,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
