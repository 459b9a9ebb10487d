from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from refinery.llm.pseudo_likelihood import fit_masked_model, split_tokens
from refinery.llm.window_network import (
    RUN_LENGTH,
    RUNS_PER_BATCH,
    NetworkShape,
    TokenStream,
    WindowNetwork,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SHAPE = NetworkShape(n_inputs=9, n_classes=5, embedding_size=3, hidden_size=12)
PUNCTUATION = re.escape(string.punctuation)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        rf"[{PUNCTUATION}]+|[^{PUNCTUATION}\x00-\x20]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def story(seed: int, n_sentences: int = 40) -> str:
    """Generate sentences from a small grammar, each containing a rare synthetic name."""
    rng = random.Random(seed)
    return " ".join(
        f"The {rng.choice(['cat meows', 'dog barks', 'cow moos'])} at {generate_text(rng.random(), 1)}"
        for _ in range(n_sentences)
    )


@pytest.fixture
def network() -> WindowNetwork:
    return WindowNetwork(
        SHAPE,
        np.random.default_rng(0).normal(0, 0.5, sum(map(math.prod, SHAPE.layers))),
    )


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    return [*EDGE_CASE_TEXTS, *map(story, range(800))]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_masked_model(
        with_conflicting_columns(
            create_documents_df(spark, enumerate(corpus)), "token", "n"
        ),
        lexicon_bytes=2000,
    )


def test_split_tokens_matches_reference_tokenizer():
    tokens, offsets = split_tokens(pa.array(EDGE_CASE_TEXTS[1:]))
    actual = [tokens[start:end].to_pylist() for start, end in pairwise(offsets)]
    assert actual == [reference_tokenize(text) for text in EDGE_CASE_TEXTS[1:]]


def test_context_is_bidirectional_and_excludes_target_token_and_other_documents(
    network,
):
    inputs = np.arange(12) % 7 + 1
    classes = np.arange(12) % 5
    offsets = np.array([0, 7, 12])
    before = network.log_probabilities(
        TokenStream(inputs, classes, offsets, SHAPE.radius)
    )
    inputs[5] = 8
    after = network.log_probabilities(
        TokenStream(inputs, classes, offsets, SHAPE.radius)
    )
    assert np.flatnonzero(before != after).tolist() == [3, 4, 6]


def test_gradient_matches_finite_differences(network):
    stream = TokenStream(
        np.arange(40) % 8 + 1, np.arange(40) % 5, np.array([0, 3, 40]), SHAPE.radius
    )
    [batch] = stream.batches()

    def compute_loss(weights: np.ndarray) -> float:
        return (
            -WindowNetwork(SHAPE, weights)
            .log_probabilities(stream)
            .sum(dtype=np.float64)
        )

    steps = np.eye(len(network.weights)) * 1e-3
    base_loss = compute_loss(network.weights)
    gradient = network.gradient(*batch) * RUN_LENGTH * RUNS_PER_BATCH
    # A step may cross a ReLU's non-differentiable point, so only one of the one-sided differences needs to match.
    slopes = np.array(
        [
            [
                sign * (compute_loss(network.weights + sign * step) - base_loss)
                for step in steps
            ]
            for sign in (1, -1)
        ]
    )
    assert np.abs(slopes / 1e-3 - gradient).min(axis=0).max() < 0.02


def test_scores_match_reference_computed_from_exact_counts(spark, corpus, model):
    token_counts = Counter(
        token for text in corpus for token in reference_tokenize(text)
    )
    lexicon = model.lexicon.value
    class_counts = 1 + np.bincount(
        lexicon.look_up(pa.array(token_counts))[1],
        list(token_counts.values()),
        lexicon.shape.n_classes,
    )
    assert len(lexicon.tokens) < len(token_counts) / 10

    def get_token_contexts(text: str | None) -> list[tuple]:
        """Pair each token with its left and right contexts, each given as (side, neighbour class, token class)."""
        tokens = reference_tokenize(text)
        classes = [*lexicon.look_up(pa.array(tokens, pa.string()))[1], None]
        return [
            (token, (side, classes[n + side], classes[n]))
            for n, token in enumerate(tokens)
            for side in (-1, 1)
        ]

    pair_counts = Counter(pair for text in corpus for pair in get_token_contexts(text))
    context_counts = Counter(context for _, context in pair_counts.elements())
    distinct_counts = Counter(context for _, context in pair_counts)

    def estimate_probability(token: str, context: tuple) -> float:
        backoff = (
            (distinct_counts[context] + 1)
            * (token_counts[token] or 1)
            / class_counts[context[-1]]
        )
        return (max(pair_counts[token, context] - 1, 0) + backoff) / (
            context_counts[context] + 1
        )

    [(top_context, _)] = distinct_counts.most_common(1)
    class_tokens = [
        token
        for token, class_id in zip(
            token_counts, lexicon.look_up(pa.array(token_counts))[1]
        )
        if class_id == top_context[-1]
    ]
    assert sum(
        estimate_probability(token, top_context)
        for token in [*class_tokens, "never seen"]
    ) == pytest.approx(1)

    def reference_score(text: str | None) -> float:
        tokens = reference_tokenize(text)
        inputs, classes, _ = lexicon.look_up(pa.array(tokens, pa.string()))
        stream = TokenStream(
            inputs, classes, np.array([0, len(tokens)]), lexicon.shape.radius
        )
        token_probs = np.reshape(
            [estimate_probability(*pair) for pair in get_token_contexts(text)], (-1, 2)
        ).mean(axis=1)
        return (
            np.log(token_probs)
            + WindowNetwork(lexicon.shape, model.weights).log_probabilities(stream)
        ).sum()

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, story(1), "never seen", story(9000, 5000)])
    ) | {None: story(2)}
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts.items(), (None, story(2))]),
        "row",
        "rare",
        "perplexity",
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(texts) + 1
    for row in scored:
        assert row.n_tokens == len(reference_tokenize(texts[row.doc_id]))
        assert row.log_likelihood == pytest.approx(
            reference_score(texts[row.doc_id]), rel=1e-5
        )
        assert (row.perplexity is None) == (row.n_tokens == 0)


def test_shuffling_held_out_text_increases_perplexity(spark, model):
    tokens = reference_tokenize(story(5000))
    docs = create_documents_df(
        spark,
        enumerate(
            [" ".join(tokens), " ".join(random.Random(0).sample(tokens, len(tokens)))]
        ),
    )
    original, shuffled = model.score(docs).orderBy("doc_id").collect()
    assert 3 * original.perplexity < shuffled.perplexity


@pytest.mark.parametrize("lexicon_bytes", [70, 2000])
def test_context_disambiguates_rare_words_with_same_suffix(spark, lexicon_bytes):
    train_df = create_documents_df(
        spark, enumerate(["a redling c b blueling d c d a b a b"] * 50)
    )
    model = fit_masked_model(train_df, shape=SHAPE, lexicon_bytes=lexicon_bytes)
    docs = create_documents_df(
        spark, enumerate(["a redling c b blueling d", "a blueling c b redling d"])
    )
    original, swapped = model.score(docs).orderBy("doc_id").collect()
    assert original.log_likelihood > swapped.log_likelihood + 1


def test_empty_corpus_produces_uniform_model(spark):
    model = fit_masked_model(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).collect() == []
    [row] = model.score(create_documents_df(spark, [(1, "any text")])).collect()
    assert row.perplexity == pytest.approx(NetworkShape().n_classes)
