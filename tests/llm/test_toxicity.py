from __future__ import annotations

import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from refinery.llm.margins import fit_linear, logistic, squared_hinge
from refinery.llm.string_kernel import (
    DECAY,
    MAX_LANDMARK_SKIPS,
    MAX_WORD_SKIPS,
    SubsequenceKernel,
)
from refinery.llm.toxicity import fit_toxicity
from refinery.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Mild insults injected into synthetic test sentences.
INSULTS = ("nitwit", "dimwit", "blockhead", "numskull")
OBFUSCATED_INSULTS = (
    "NITWIT!",
    "n.i.t.w.i.t",
    "d i m w i t",
    "dimmwit",
    "blocxkhead",
    "nuumskuull",
    "num*skull",
    "bloqckhezad",
)
LABEL_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed: int, word: str = "") -> str:
    return f"{generate_text(seed, 4)[:-1]} {word} {generate_text(seed + 5000, 4)}"


def reference_skipgram_weights(word: str, max_skips: int) -> dict[str, float]:
    padded, weights = f" {word} ", {}
    for indices in combinations(range(len(padded)), 3):
        if (skips := indices[2] - indices[0] - 2) <= max_skips:
            skipgram = "".join(padded[index] for index in indices)
            weights[skipgram] = max(weights.get(skipgram, 0), DECAY**skips)
    return weights


def dot_product(left: dict, right: dict) -> float:
    return sum(weight * right.get(skipgram, 0) for skipgram, weight in left.items())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, INSULTS[n // 3 % 4] if n % 3 == 0 else ""))
        for n in range(900)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(902)),
        (1, None),
        (None, 1),
        (3, 0),
        (4, 7),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (901, None), (None, "no id")]),
        "id",
        "is_toxic",
        "toxic",
    )
    return fit_toxicity(
        docs,
        create_local_df(spark, labels, LABEL_SCHEMA),
        max_texts_per_label=400,
        n_landmarks=32,
    )


def test_subsequence_kernel_matches_reference():
    landmarks = ["idiot", "aaaa", "é"]
    words = ["idiot", "idxiot", "aaaaaaa", "éa", "zzz"]
    expected = np.zeros((len(words), 2, len(landmarks)))
    for row, column in np.ndindex(len(words), len(landmarks)):
        word_weights = reference_skipgram_weights(words[row], MAX_WORD_SKIPS)
        landmark_weights = reference_skipgram_weights(landmarks[column], MAX_WORD_SKIPS)
        compact_weights = reference_skipgram_weights(
            landmarks[column], MAX_LANDMARK_SKIPS
        )
        containment = (
            dot_product(word_weights, compact_weights)
            / dot_product(compact_weights, compact_weights)
        ) ** 6
        expected[row, :, column] = (
            containment,
            containment
            * (
                dot_product(landmark_weights, landmark_weights)
                / dot_product(word_weights, word_weights)
            )
            ** 3,
        )
    assert SubsequenceKernel(landmarks)(pa.array(words)) == pytest.approx(
        expected.reshape(len(words), -1), rel=1e-4
    )


@pytest.mark.parametrize("loss", [squared_hinge, logistic])
def test_solver_converges_to_stationary_point(loss):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    sample_weights = rng.uniform(0.5, 2, 300)
    signs = np.where(features[:, 0] + rng.normal(size=300) > 1, 1, -1)
    weights, bias = fit_linear(features, signs > 0, sample_weights, loss)
    score_gradients = (
        sample_weights * signs * loss(signs * (features @ weights + bias))[1]
    )
    assert (
        np.abs([*(weights + score_gradients @ features), score_gradients.sum()]).max()
        < 0.01
    )


def test_classifies_held_out_sentences_correctly(spark, model):
    rows = [
        (n, make_sentence(n, INSULTS[n % 4] if n % 3 == 0 else ""))
        for n in range(1000, 1300)
    ]
    assert all(
        row.predicted == (row.doc_id % 3 == 0)
        for row in model.score(create_documents_df(spark, rows)).collect()
    )


def test_detects_obfuscated_insults(spark, model):
    docs = create_documents_df(
        spark,
        [
            (n, make_sentence(2000 + n, word))
            for n, word in enumerate(OBFUSCATED_INSULTS)
        ],
    )
    assert [
        OBFUSCATED_INSULTS[row.doc_id]
        for row in model.score(docs).collect()
        if not row.predicted
    ] == []


def test_detects_split_insults_but_not_across_sentences_or_documents(spark, model):
    # The word splits are synthetic test data.
    split_insult_texts = [
        make_sentence(3000 + n, word)
        for n, word in enumerate(("nit wit", "blo ckh ead", "num - skull", "d i m wit"))
    ]
    texts = [
        *split_insult_texts,
        make_sentence(3010, "nit. Wit"),
        f"{generate_text(3011, 4)} nit",
        f"wit {generate_text(3012, 4)}",
    ]
    scored = (
        model.score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 1, 1, 1, 0, 0, 0]


def test_learns_many_rare_insults_without_flagging_non_toxic_phrase(spark):
    # Random strings serve as synthetic insults.
    insults = [
        "loser",
        *("".join(Random(n).choices(string.ascii_lowercase, k=8)) for n in range(199)),
    ]
    train_words = [*insults * 4, *["lo ser"] * 20, *[""] * 780]
    docs = create_documents_df(
        spark, [(n, make_sentence(n % 20, word)) for n, word in enumerate(train_words)]
    )
    model = fit_toxicity(
        docs,
        create_local_df(
            spark,
            [(n, int(word in insults)) for n, word in enumerate(train_words)],
            LABEL_SCHEMA,
        ),
    )
    eval_words = [*insults, "los er", "lo ser", ""]
    scored = model.score(
        create_documents_df(
            spark,
            [(n, make_sentence(4000 + n, word)) for n, word in enumerate(eval_words)],
        )
    ).collect()
    assert {eval_words[row.doc_id] for row in scored if not row.predicted} == {
        "lo ser",
        "",
    }


def test_scores_long_texts_without_truncation_and_handles_edge_cases(spark, model):
    long_text = generate_text(7, 50_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(None, f"{long_text}\nYou nitwit")] * 2,
    ]
    scored = model.score(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "predicted")
    ).collect()
    assert [row.worst_sentence for row in scored] == [None] * (len(rows) - 2) + [
        "You nitwit"
    ] * 2
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert scored[0].score == scored[1].score == 0 and scored[-1] == scored[-2]
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    docs = create_documents_df(spark, [(1, "You nitwit"), (2, None)])
    assert [
        row.score
        for row in fit_toxicity(docs, create_local_df(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .collect()
    ] == [0, 0]


def test_fit_handles_labelled_texts_without_words(spark):
    docs = create_documents_df(spark, [(1, None), (2, ""), (3, "123")])
    model = fit_toxicity(
        docs, create_local_df(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert [row.predicted for row in model.score(docs).collect()] == [0, 0, 0]
