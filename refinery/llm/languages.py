"""Language identification with per-language proportions for multilingual documents.

Each word is generated by one language, with a likelihood computed from its character n-grams. A document is modeled
as a mixture of languages, with a penalty per language. See Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from refinery.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    map_batches,
    segment_sums,
    split_batches,
    slice_by_bytes,
    sanitize_text,
)
from refinery.llm.mixtures import responsibilities, select_mixtures
from refinery.llm.words import (
    WordCache,
    split_words,
    extend_hash,
    padded_code_points,
    normalize_words,
)

UNDETERMINED = "und"
MAX_ORDER = 4
HASH_BITS = 18
# Limits the size of the broadcast model, since each language profile takes 1 MB.
MAX_LANGUAGES = 256
# Interpolation weight of the average profile, so that unseen n-grams have nonzero probability.
SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, since names and loanwords can appear in any language.
LOANWORD_LIKELIHOOD = 1e-4
# Chunk size (text bytes times languages), which limits the likelihoods a task holds in memory at once.
CELLS_PER_CHUNK = 2**24

_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and the per-language log-probabilities of hashed n-grams."""

    languages: tuple[str, ...]
    profiles: Broadcast

    def identify(
        self, docs: DataFrame, *, penalty: float = 12.0, text_col: str = "text"
    ) -> DataFrame:
        """Add `lang_pred`, `score` and `languages` to each row, using the full text. Requires no shuffle.

        `languages` lists the detected languages by descending share of letters. A language is selected if it raises
        the log-likelihood by `penalty` plus half the log of the word count. `lang_pred` is the top language, and
        `score` is its share times the posterior probability that the words assigned to it are in that language.

        Null text and text without letters get `und` with score 0, as does every row if the model has no languages.
        Ties are broken by language sort order. Duplicate rows get identical results. Existing output columns are
        overwritten and other columns are preserved. Empty input returns an empty DataFrame.
        """
        return annotate(
            docs, sanitize_text(text_col), _SCHEMA, lambda: self._identifier(penalty)
        )

    def _identifier(self, penalty: float) -> Callable[[pa.Array], Columns]:
        if not self.languages:
            return lambda texts: (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            )
        cache = WordCache(self._likelihoods)

        def identify(texts: pa.Array) -> Columns:
            chunks = slice_by_bytes(texts, CELLS_PER_CHUNK // len(self.languages))
            return list(
                zip(
                    *(
                        row
                        for chunk in chunks
                        for row in self._verdicts(texts[chunk], cache, penalty)
                    )
                )
            )

        return identify

    def _likelihoods(self, words: pa.Array) -> pa.Array:
        """Return each word's likelihood per language, relative to its most likely language."""
        word_indices, ngrams = _hash_ngrams(words)
        # Average over the n-gram orders, since each order covers the same characters.
        log_probs = (
            np.array(
                [
                    np.bincount(word_indices, row[ngrams], len(words))
                    for row in self.profiles.value
                ]
            )
            / MAX_ORDER
        )
        relative = np.maximum(
            np.exp(log_probs - log_probs.max(axis=0)), LOANWORD_LIKELIHOOD
        )
        return pa.FixedSizeListArray.from_arrays(
            relative.T.astype(np.float32).ravel(), len(self.languages)
        )

    def _verdicts(
        self, texts: pa.Array, cache: WordCache, penalty: float
    ) -> list[tuple]:
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        vocab = normalize_words(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        lengths = pc.utf8_length(vocab).to_numpy()[word_ids]
        all_sizes = np.diff(sizes_to_offsets(lengths > 0)[offsets])
        sizes = all_sizes[all_sizes > 0]
        word_ids = word_ids[lengths > 0]
        lengths = lengths[lengths > 0]
        likelihoods = (
            cache(vocab)
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
            .T.take(word_ids, axis=1)
        )

        proportions = select_mixtures(likelihoods, sizes, penalty + np.log(sizes) / 2)
        posteriors = responsibilities(likelihoods, sizes, proportions)
        shares = segment_sums(posteriors * lengths, sizes_to_offsets(sizes))
        shares /= shares.sum(axis=0)
        top_langs = shares.argmax(axis=0)
        top_posteriors = posteriors[
            np.repeat(top_langs, sizes), np.arange(len(word_ids))
        ]
        log_likelihoods = segment_sums(
            np.log(likelihoods) * top_posteriors, sizes_to_offsets(sizes)
        )
        probs = np.exp(log_likelihoods - np.logaddexp.reduce(log_likelihoods, axis=0))

        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        for doc_index, top_lang, doc_shares, doc_probs in zip(
            np.flatnonzero(all_sizes), top_langs, shares.T, probs.T
        ):
            detected = [
                (language, share)
                for language, share in zip(self.languages, doc_shares.tolist())
                if share
            ]
            score = doc_shares[top_lang] * doc_probs[top_lang]
            predictions[doc_index] = (
                self.languages[top_lang],
                score,
                sorted(detected, key=lambda entry: -entry[1]),
            )
        return predictions


def fit_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Fit character n-gram profiles on the labeled rows of `docs`. Text is never shuffled or collected.

    Duplicate rows are counted each time. Languages whose texts contain no letters are skipped. Raises `ValueError`
    if there are more than `MAX_LANGUAGES` languages.
    """
    labeled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    langs = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"column {lang_col} holds more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = defaultdict(lambda: np.zeros(2**HASH_BITS))
        for batch in split_batches(batches, "text"):
            for lang in batch["lang"].unique():
                word_counts = split_words(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )[0].value_counts()
                word_indices, ngrams = _hash_ngrams(
                    normalize_words(word_counts.field("values"))
                )
                counts[lang.as_py()] += np.bincount(
                    ngrams,
                    word_counts.field("counts").to_numpy()[word_indices],
                    2**HASH_BITS,
                )
        for lang, lang_counts in counts.items():
            buckets = np.flatnonzero(lang_counts)
            yield langs.index(lang) << HASH_BITS | buckets, lang_counts[buckets]

    partial_counts = map_batches(labeled_df, "cell int, n double", count_ngrams)
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(langs), 2**HASH_BITS), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    has_ngrams = counts.any(axis=1)
    profiles = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    background = (
        profiles.sum(axis=0) / max(len(profiles), 1) + 2.0**-HASH_BITS * SMOOTHING
    )
    profiles = np.log((1 - SMOOTHING) * profiles + SMOOTHING * background)
    fitted_langs = tuple(lang for lang, flag in zip(langs, has_ngrams) if flag)
    return LanguageModel(
        fitted_langs, docs.sparkSession.sparkContext.broadcast(profiles)
    )


def is_accepted(min_score: float = 0.4, wanted: Sequence[str] | None = None) -> Column:
    """Return whether a row has a predicted language that scores at least `min_score` and is in `wanted`, if given."""
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return (
        is_confident
        if wanted is None
        else is_confident & col("lang_pred").isin(*wanted)
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram up to `MAX_ORDER`, space-padding both ends of non-empty words."""
    code_points, word_indices = padded_code_points(words)
    has_letters = (pc.binary_length(words).to_numpy() > 0)[word_indices]
    code_points = code_points[has_letters]
    word_indices = word_indices[has_letters]
    hashes = extend_hash(0, code_points)
    ngrams_by_order = [(word_indices, hashes)]
    for offset in range(1, MAX_ORDER):
        hashes = extend_hash(hashes[:-1], code_points[offset:])
        is_same_word = word_indices[:-offset] == word_indices[offset:]
        ngrams_by_order.append(
            (word_indices[offset:][is_same_word], hashes[is_same_word])
        )
    word_indices, hashes = map(np.concatenate, zip(*ngrams_by_order))
    return word_indices, (hashes >> 32 - HASH_BITS).astype(np.intp)
