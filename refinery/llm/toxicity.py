"""Toxicity classification using a sentence-level SVM with a subsequence string kernel and Nyström landmarks.

The kernel between two sentences is the sum of the kernels between their words. A sentence's margin is therefore a
sum over its words, and each distinct word is compared with the landmarks once. Normalisation strips non-letters and
merges consecutive single letters, so `i.d.i.o.t` and `i d i o t` become `idiot`; the kernel's gaps handle `idiiot`
and `idxiot`. Adjacent words that concatenate to a landmark, such as `id iot`, are replaced by that landmark if this
increases the margin, unless the same phrase occurs in clean training texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    sqrt,
    struct,
    xxhash64,
)

from refinery.llm.batches import (
    Columns,
    annotate,
    sizes_to_offsets,
    get_bytes_and_offsets,
    from_bytes,
    map_batches,
    segment_indices,
    segment_sums,
    split_batches,
    sanitize_text,
)
from refinery.llm.margins import fit_linear, logistic, sigmoid, squared_hinge
from refinery.llm.string_kernel import SubsequenceKernel
from refinery.llm.words import WordCache, split_words, normalize_words
from refinery.operators.joins import lookup
from refinery.session import materialize, union_all

THRESHOLD = 0.5
MAX_SENTENCE_WORDS = 32
MAX_LANDMARK_LETTERS = 40
MINING_PASSES = 2
SENTENCES_PER_TEXT = 2
OBFUSCATION_COST = 0.5
# Word association is (observed - expected toxic texts) / (texts + smoothing), which shrinks rare words towards zero.
ASSOCIATION_SMOOTHING = 8
# The bootstrap classifier treats a sentence as toxic if any of its words reaches this association score.
STRONG_ASSOCIATION_THRESHOLD = 0.3

_SENTENCES_PER_CHUNK = 64
# Matches a space between two standalone letters.
_LETTER_SPACING_PATTERN = r" (?=\p{L}(?![\p{L}\p{N}'’]))(?<=(?<![\p{L}\p{N}'’])\p{L} )"


@dataclass(frozen=True)
class SentenceClassifier:
    """Kernel SVM whose sentence margin is `bias` plus the dot product of each word's kernel row with `weights`.

    `clean_phrases` are benign phrases that happen to concatenate to a landmark; they are never merged.
    """

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float
    clean_phrases: tuple[str, ...] = ()

    def word_margins(
        self, normalized_words: pa.Array, kernel: SubsequenceKernel
    ) -> np.ndarray:
        return kernel(normalized_words) @ self.weights


class _BootstrapClassifier(SentenceClassifier):
    """Initial classifier used before training: exact landmark matches score their weight, and other words score 0."""

    def word_margins(
        self, normalized_words: pa.Array, kernel: SubsequenceKernel
    ) -> np.ndarray:
        landmark_indices = pc.index_in(
            normalized_words, pa.array(self.landmarks, pa.string())
        ).fill_null(-1)
        return np.append(self.weights, 0)[landmark_indices.to_numpy()]


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier and a logistic calibration from sentence margins to a text's toxicity probability."""

    machine: SentenceClassifier
    slopes: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if `score` >= `THRESHOLD`) and, for toxic texts, `worst_sentence`.

        Scores every sentence without a shuffle. Null or empty texts score 0. Ties for the worst sentence go to the
        first one. Duplicate rows get the same score. Existing columns with these three names are overwritten and
        all others are preserved. Empty input produces empty output.
        """
        return annotate(
            docs,
            _collapse_spaced_letters(text_col),
            "score double, predicted int, worst_sentence string",
            self._scorer,
        )

    def _scorer(self) -> Callable[[pa.Array], Columns]:
        scorer = _SentenceScorer(self.machine)

        def score(texts: pa.Array) -> Columns:
            sentences = scorer(texts)
            scores = sigmoid(sentences.evidence() @ self.slopes + self.intercept) * (
                np.diff(sentences.of_texts) > 0
            )
            is_toxic = scores >= THRESHOLD
            worst_indices = [
                sentences.worst(text_index, 1)[0] if toxic else None
                for text_index, toxic in enumerate(is_toxic)
            ]
            return (
                scores,
                is_toxic.astype(np.int32),
                sentences.texts().take(pa.array(worst_indices, pa.int64())),
            )

        return score


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts_per_label: int = 4000,
    n_landmarks: int = 256,
    cost: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the sentences or documents in `docs` that `labels` marks as toxic (1) or clean (0).

    Samples at most `max_texts_per_label` texts per label by id hash. All sentences in a clean text are treated as
    clean. For toxic texts, training alternates between selecting the toxic sentences and refitting the SVM, as in
    Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002). Landmark selection and sentence
    mining run in Spark; only the mined sentences' Nyström features are collected to the driver for fitting.

    The landmark count can exceed `n_landmarks` if the sample has a large toxic vocabulary, and solver memory grows
    quadratically with that count.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is treated as toxic, and an id
    with multiple texts uses the first in sort order. If either class is missing, the model scores every text 0.
    """
    sample, label_counts = _sample_by_label(
        docs, labels, max_texts_per_label, id_col, text_col, label_col
    )
    if len(label_counts) < 2:
        return ToxicityModel(
            SentenceClassifier((), np.zeros(0), -1.0), np.zeros(3), -np.inf
        )

    sample_counts = {
        label: min(size, max_texts_per_label) for label, size in label_counts.items()
    }
    toxic_words, benign_words = _choose_landmarks(
        sample, sample_counts[True] / sum(sample_counts.values()), n_landmarks
    )
    initial_weights = (
        np.array([*toxic_words.values(), *[0] * len(benign_words)])
        / STRONG_ASSOCIATION_THRESHOLD
    ) ** 4
    classifier = _BootstrapClassifier(
        (*toxic_words, *benign_words), initial_weights, -1.0
    )
    classifier = replace(classifier, clean_phrases=_clean_phrases(sample, classifier))
    whitening = SubsequenceKernel(classifier.landmarks).whitening()

    features = np.empty((0, whitening.shape[1]), np.float16)
    is_toxic = np.empty(0, bool)
    sample_weights = np.empty(0)
    for _ in range(MINING_PASSES):
        mined = _mine_sentences(sample, classifier, whitening).toArrow()
        mined = mined.sort_by([("id", "ascending"), ("place", "ascending")])
        mined_features = (
            get_bytes_and_offsets(mined["features"].combine_chunks())[0]
            .view(np.float16)
            .reshape(len(mined), features.shape[1])
        )
        # Retain hard negatives from earlier passes so the classifier does not regress on them.
        features = np.vstack([features[~is_toxic], mined_features])
        sample_weights = np.append(
            sample_weights[~is_toxic], cost * mined["cost"].to_numpy()
        )
        is_toxic = np.append(is_toxic[~is_toxic], mined["is_toxic"].to_numpy())
        del mined, mined_features
        pa.default_memory_pool().release_unused()
        weights, bias = fit_linear(features, is_toxic, sample_weights, squared_hinge)
        classifier = SentenceClassifier(
            classifier.landmarks, whitening @ weights, bias, classifier.clean_phrases
        )
    return _calibrate(
        sample,
        classifier,
        {label: label_counts[label] / sample_counts[label] for label in label_counts},
    )


@dataclass(frozen=True)
class _ScoredSentences:
    """Sentence boundaries and margins for a batch of texts.

    `letters` is the normalised form of `words`. `bounds` holds each sentence's offset into the words, and `of_texts`
    holds each text's offset into the sentences. `phrases` are the word spans that concatenate to a landmark.
    """

    words: pa.Array
    letters: pa.DictionaryArray
    bounds: np.ndarray
    margins: np.ndarray
    of_texts: np.ndarray
    phrases: pa.Array

    def texts(self) -> pa.Array:
        data, word_offsets = get_bytes_and_offsets(self.words)
        return pc.ascii_trim_whitespace(
            from_bytes(data, word_offsets[self.bounds], pa.string())
        )

    def letters_in(self, sentence_indices: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        sizes = self.bounds[sentence_indices + 1] - self.bounds[sentence_indices]
        return self.letters.take(
            segment_indices(self.bounds[sentence_indices], sizes)
        ).dictionary_decode(), sizes_to_offsets(sizes)

    def worst(self, text_index: int, count: int) -> np.ndarray:
        start, end = self.of_texts[text_index : text_index + 2]
        return start + np.argsort(-self.margins[start:end], kind="stable")[:count]

    def evidence(self) -> np.ndarray:
        """Return calibration features per text, based on its maximum margin, clipped margin sum and sentence count.

        The sentence count is included because longer texts are more likely to contain false positives.
        """
        max_margins = [
            self.margins[start:end].max(initial=-1.0)
            for start, end in pairwise(self.of_texts)
        ]
        margin_sums = segment_sums(np.clip(self.margins + 0.5, 0, 1.5), self.of_texts)
        return np.column_stack(
            [
                np.minimum(max_margins, 1),
                np.log1p(margin_sums),
                np.log1p(np.diff(self.of_texts)),
            ]
        )


class _SplitWordMatcher:
    """Finds spans of two or more words, with no length limit, whose letters concatenate to one of `targets`."""

    def __init__(self, targets: Sequence[str]):
        self.targets = pa.array(targets, pa.string())
        self._beginnings = pa.array(
            {word[:length] for word in targets for length in range(1, len(word))},
            pa.string(),
        )

    def __call__(
        self, normalized_words: pa.DictionaryArray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the spans as three rows (start, end, target index) and their phrases. No span crosses a boundary."""
        vocabulary = normalized_words.dictionary
        word_ids = normalized_words.indices.to_numpy()
        positions = np.flatnonzero(pc.binary_length(vocabulary).to_numpy()[word_ids])
        word_ids = word_ids[positions]
        segment_ids = np.append(np.cumsum(is_boundary)[positions], -1)
        starts = np.flatnonzero(_is_in(vocabulary, self._beginnings)[word_ids])
        phrases = vocabulary.take(word_ids[starts])
        span_length = 1
        spans = [np.empty((3, 0), np.int64)]
        matched_phrases = [phrases[:0]]
        while len(starts):
            in_same_segment = segment_ids[starts + span_length] == segment_ids[starts]
            starts = starts[in_same_segment]
            phrases = pc.binary_join_element_wise(
                phrases.filter(in_same_segment),
                vocabulary.take(word_ids[starts + span_length]),
                " ",
            )
            joined = pc.replace_substring(phrases, " ", "")
            target_indices = pc.index_in(joined, self.targets).fill_null(-1).to_numpy()
            spans.append(
                np.stack(
                    [
                        positions[starts],
                        positions[starts + span_length] + 1,
                        target_indices,
                    ]
                )[:, target_indices >= 0]
            )
            matched_phrases.append(phrases.filter(target_indices >= 0))
            is_prefix = _is_in(joined, self._beginnings)
            starts = starts[is_prefix]
            phrases = phrases.filter(is_prefix)
            span_length = span_length + 1
        return np.hstack(spans), pa.concat_arrays(matched_phrases)


class _SentenceScorer:
    """Computes sentence margins, splitting texts at newlines, end punctuation and every `MAX_SENTENCE_WORDS` words."""

    def __init__(self, classifier: SentenceClassifier):
        self.kernel = SubsequenceKernel(classifier.landmarks)
        self._word_margins = WordCache(
            lambda words: pa.array(classifier.word_margins(words, self.kernel))
        )
        self._bias = classifier.bias
        self._speller = _SplitWordMatcher(classifier.landmarks)
        self._clean_phrases = pa.array(classifier.clean_phrases, pa.string())

    def __call__(self, texts: pa.Array) -> _ScoredSentences:
        words, text_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        data, word_offsets = get_bytes_and_offsets(words)

        is_boundary = np.append(
            pc.match_substring(vocabulary, "\n").to_numpy(zero_copy_only=False)[
                word_ids
            ],
            True,
        )
        is_boundary[1:] |= np.isin(data[word_offsets[1:] - 1], list(b".!?"))
        is_boundary[text_offsets] = True
        positions = np.arange(len(is_boundary))
        sentence_offsets = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_boundary))
            % MAX_SENTENCE_WORDS
            == 0
        )

        normalized_words = pa.DictionaryArray.from_arrays(
            encoded.indices, normalize_words(vocabulary)
        )
        spans, phrases = self._speller(normalized_words, is_boundary)
        normalized_words, word_margins = self._rejoined(
            normalized_words, spans[:, ~_is_in(phrases, self._clean_phrases)]
        )
        margins = segment_sums(word_margins, sentence_offsets) + self._bias
        return _ScoredSentences(
            words,
            normalized_words,
            sentence_offsets,
            margins,
            np.searchsorted(sentence_offsets, text_offsets),
            phrases,
        )

    def _rejoined(
        self, normalized_words: pa.DictionaryArray, spans: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Replace each span with its landmark if that increases the margin, and return the words and their margins."""
        vocabulary = pa.concat_arrays(
            [normalized_words.dictionary, self._speller.targets, pa.array([""])]
        )
        margins = self._word_margins(vocabulary).to_numpy()
        word_ids = normalized_words.indices.to_numpy().copy()
        for start, end, target_index in spans.T:
            merged_id = len(normalized_words.dictionary) + target_index
            if margins[merged_id] > margins[word_ids[start:end]].sum():
                word_ids[start], word_ids[start + 1 : end] = (
                    merged_id,
                    len(vocabulary) - 1,
                )
        return pa.DictionaryArray.from_arrays(word_ids, vocabulary), margins[word_ids]


def _is_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(values, value_set).to_numpy(zero_copy_only=False)


def _collapse_spaced_letters(text_col: str) -> Column:
    return regexp_replace(sanitize_text(text_col), _LETTER_SPACING_PATTERN, "")


def _sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> tuple[DataFrame, dict[bool, int]]:
    """Return up to `limit` texts per label and the total count per label. Only the sampled texts are shuffled."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg((F.max("label") == 1).alias("is_toxic"))
    )
    doc_labels = materialize(doc_labels.join(texts.select("id").distinct(), "id"))
    sampled_labels = union_all(
        doc_labels.filter(col("is_toxic") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
        for label in (False, True)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "is_toxic")
        .agg(F.min("text").alias("text"))
    )
    # Append a full stop so that even an empty text yields one training sentence.
    sample = sample.withColumns(
        {
            "id": xxhash64("id"),
            "text": concat(_collapse_spaced_letters("text"), lit(".")),
        }
    )
    return materialize(sample), dict(doc_labels.groupBy("is_toxic").count().collect())


def _choose_landmarks(
    sample: DataFrame, toxic_fraction: float, n_landmarks: int
) -> tuple[dict[str, float], list[str]]:
    """Select the words most associated with toxic texts, with their scores, and the benign words most similar to them.

    Every strongly associated word and the top word of each toxic text are included, even beyond `n_landmarks`.
    """
    words = array_distinct(
        split(regexp_replace(lower("text"), r"[^\p{L}\s]+", ""), r"\s+")
    )
    association = (count_if("is_toxic") - toxic_fraction * F.count("*")) / (
        F.count("*") + ASSOCIATION_SMOOTHING
    )
    doc_words = sample.select("id", "is_toxic", explode(words).alias("word"))
    vocabulary = materialize(
        doc_words.filter(F.length("word").between(1, MAX_LANDMARK_LETTERS))
        .groupBy("word")
        .agg(count_if(~col("is_toxic")).alias("n_clean"), association.alias("leaning"))
    )

    def get_top_words(df: DataFrame, score: Column, count: int) -> dict[str, float]:
        return dict(
            df.filter(score > 0)
            .orderBy(score.desc(), "word")
            .select("word", score)
            .take(count)
        )

    toxic_words = get_top_words(vocabulary, col("leaning"), n_landmarks // 2)
    n_benign = n_landmarks - len(toxic_words)
    associated_words = vocabulary.filter("leaning > 0").select("word", "leaning")
    top_word = F.max(struct("leaning", "word")).alias("worst")
    top_word_per_doc = (
        lookup(doc_words.filter("is_toxic"), associated_words, ["word"], "inner")
        .groupBy("id")
        .agg(top_word)
    )
    required_words = associated_words.filter(
        col("leaning") >= STRONG_ASSOCIATION_THRESHOLD
    ).union(top_word_per_doc.select("worst.word", "worst.leaning"))
    toxic_words |= dict(sorted(required_words.distinct().collect()))

    def make_similarity_scorer() -> Callable[[pa.Array], Columns]:
        kernel = SubsequenceKernel(list(toxic_words))
        weights = np.tile(list(toxic_words.values()), 2) ** 2
        max_similarity = WordCache(
            lambda word_batch: pa.array(
                (kernel(word_batch) * weights).max(axis=1, initial=0)
            )
        )
        return lambda word_batch: [max_similarity(word_batch)]

    benign_candidates = annotate(
        vocabulary.filter(~col("word").isin(*toxic_words)),
        col("word"),
        "likeness double",
        make_similarity_scorer,
    )
    return toxic_words, list(
        get_top_words(benign_candidates, col("likeness") * sqrt("n_clean"), n_benign)
    )


def _clean_phrases(
    sample: DataFrame, classifier: SentenceClassifier
) -> tuple[str, ...]:
    """Return the phrases in clean texts that happen to concatenate to a landmark, such as the Spanish `lo ser`."""

    def find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scorer = _SentenceScorer(classifier)
        for chunk in split_batches(batches, "text"):
            yield [scorer(chunk["text"]).phrases.unique()]

    rows = map_batches(
        sample.filter(~col("is_toxic")), "phrase string", find_phrases
    ).collect()
    return tuple(sorted({row.phrase for row in rows}))


def _mine_sentences(
    sample: DataFrame, classifier: SentenceClassifier, whitening: np.ndarray
) -> DataFrame:
    """Return float16 features for each text's highest-margin sentences and for obfuscated copies of the toxic ones."""

    def encode_features(kernel_sums: np.ndarray) -> list[bytes]:
        return [row.tobytes() for row in (kernel_sums @ whitening).astype(np.float16)]

    def mine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scorer = _SentenceScorer(classifier)
        for chunk in split_batches(batches, "text"):
            sentences, labels = scorer(chunk["text"]), chunk["is_toxic"].to_numpy(
                zero_copy_only=False
            )
            # A toxic text's top sentence is always a positive example; the others need a positive margin.
            examples = (
                (text_index, rank, sentence_index)
                for text_index, is_toxic in enumerate(labels)
                for rank, sentence_index in enumerate(
                    sentences.worst(text_index, SENTENCES_PER_TEXT)
                )
                if not is_toxic or not rank or sentences.margins[sentence_index] > 0
            )
            for example_batch in batched(examples, _SENTENCES_PER_CHUNK):
                text_indices, ranks, sentence_indices = np.array(example_batch).T
                ids, is_toxic = (
                    chunk["id"].to_numpy()[text_indices],
                    labels[text_indices],
                )
                normalized_words, offsets = sentences.letters_in(sentence_indices)
                kernel_rows = scorer.kernel(normalized_words)
                kernel_sums = np.add.reduceat(kernel_rows, offsets[:-1])
                yield ids, ranks, is_toxic, np.ones(len(ids)), encode_features(
                    kernel_sums
                )

                word_margins = classifier.word_margins(normalized_words, scorer.kernel)
                top_word_indices = np.array(
                    [
                        start + word_margins[start:end].argmax()
                        for start, end in pairwise(offsets)
                    ]
                )
                obfuscated_words = map(
                    _obfuscate_word,
                    normalized_words.take(top_word_indices).to_pylist(),
                    (ids ^ ranks).tolist(),
                )
                kernel_sums = (
                    kernel_sums
                    - kernel_rows[top_word_indices]
                    + scorer.kernel(pa.array(obfuscated_words))
                )[is_toxic]
                yield ids[is_toxic], ~ranks[is_toxic], is_toxic[is_toxic], [
                    OBFUSCATION_COST
                ] * len(kernel_sums), encode_features(kernel_sums)

    return map_batches(
        sample,
        "id long, place long, is_toxic boolean, cost double, features binary",
        mine_partition,
    )


def _obfuscate_word(word: str, seed: int) -> str:
    """Insert a random letter into `word` to simulate filter evasion."""
    rng = Random(seed)
    position = rng.randrange(1, max(len(word), 2))
    return word[:position] + rng.choice(string.ascii_lowercase) + word[position:]


def _calibrate(
    sample: DataFrame, classifier: SentenceClassifier, class_weights: dict[bool, float]
) -> ToxicityModel:
    """Fit Platt scaling, weighting each sampled text by the inverse sampling rate of its label."""

    def make_feature_extractor() -> Callable[[pa.Array], Columns]:
        scorer = _SentenceScorer(classifier)
        return lambda texts: [list(scorer(texts).evidence())]

    feature_table = (
        annotate(sample, col("text"), "evidence array<double>", make_feature_extractor)
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    is_toxic = feature_table["is_toxic"].to_numpy()
    sample_weights = np.where(is_toxic, class_weights[True], class_weights[False])
    features = np.stack(feature_table["evidence"].to_numpy())
    sample_weights = sample_weights / sample_weights.mean()
    slopes, intercept = fit_linear(features, is_toxic, sample_weights, logistic)
    if slopes[-1] > 0:
        # Refit without the length feature: a positive coefficient would flag any sufficiently long clean text as toxic.
        slopes, intercept = fit_linear(
            features * [1, 1, 0], is_toxic, sample_weights, logistic
        )
    return ToxicityModel(classifier, slopes, intercept)
