from __future__ import annotations

import numpy as np
import pytest

from refinery.llm.languages import fit_language_model, is_accepted
from refinery.llm.mixtures import fit_mixtures, select_mixtures
from refinery.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ba ne ri to ku la",
    "bb": "sch ung ne ei to ß",
    "cc": "é ou la que ri ç",
}
SCHEMA = "text string, lang string"


def generate_language_text(language: str, seed: int, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, n, 100), language)
        for language in SYLLABLES
        for n in range(10)
    ]
    edge_cases = [
        rows[0],
        (None, "aa"),
        ("123", "digits"),
        (generate_language_text("aa", 0, 500), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_local_df(spark, rows + edge_cases, SCHEMA).coalesce(2), "cell", "n"
        )
    )


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).uniform(0.01, 1, (2, 700)) ** 4
    sizes = np.array([200, 500])
    proportions, log_likelihoods = fit_mixtures(
        likelihoods, sizes, np.ones((2, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)
    for group, group_likelihoods in enumerate(np.split(likelihoods, [200], axis=1)):
        grid_log_likelihoods = np.log(
            np.column_stack([grid, 1 - grid]) @ group_likelihoods
        ).sum(axis=1)
        assert proportions[0, group] == pytest.approx(
            grid[grid_log_likelihoods.argmax()], abs=0.005
        )
        assert log_likelihoods[group] == pytest.approx(
            grid_log_likelihoods.max(), abs=0.01
        )


def test_selects_component_only_if_gain_exceeds_penalty():
    likelihoods = np.tile(
        np.repeat([[1, 0.001], [0.001, 1], [0.01, 0.01]], [95, 5], axis=1), 2
    )
    proportions = select_mixtures(
        likelihoods, np.array([100, 100]), penalties=np.array([5.0, 20.0])
    )
    assert proportions.T == pytest.approx(
        np.array([[0.95, 0.05, 0], [1, 0, 0]]), abs=0.005
    )


def test_identifies_held_out_monolingual_texts(spark, model):
    labels = [language for language in SYLLABLES for _ in range(30)]
    docs_df = create_documents_df(
        spark,
        [
            (n, generate_language_text(language, 100 + n, 8 + n))
            for n, language in enumerate(labels)
        ],
    )
    predictions = model.identify(docs_df).filter(is_accepted()).collect()
    assert model.languages == tuple(SYLLABLES)
    assert [(row.lang_pred, len(row.languages)) for row in predictions] == [
        (language, 1) for language in labels
    ]


def test_estimates_language_shares_for_long_multilingual_text(spark, model):
    segments = {
        "cc": generate_language_text("cc", 1, 9000),
        "bb": generate_language_text("bb", 2, 21_000),
    }
    letter_counts = {
        language: sum(map(str.isalpha, text)) for language, text in segments.items()
    }
    predictions_df = model.identify(
        create_documents_df(spark, [(1, "\n".join(segments.values()))])
    )
    [row] = predictions_df.withColumn("is_wanted", is_accepted(wanted=["cc"])).collect()
    expected_shares = {
        language: count / sum(letter_counts.values())
        for language, count in letter_counts.items()
    }
    assert dict(row.languages) == pytest.approx(expected_shares, abs=0.02)
    assert (
        row.lang_pred == "bb"
        and row.score == pytest.approx(expected_shares["bb"], abs=0.02)
        and not row.is_wanted
    )


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ne"), (None, "ne")]
    predictions = model.identify(
        with_conflicting_columns(
            create_documents_df(spark, rows), "score", "lang", "languages"
        )
    ).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and predictions[-1] == predictions[-2]
        and predictions[-1].score < 0.9
    )
    assert (
        model.identify(create_documents_df(spark, [(1, None)])).first().languages == []
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(create_local_df(spark, [], SCHEMA))
    assert (
        model.identify(create_documents_df(spark, [(1, "word")])).first().lang_pred
        == "und"
    )
    assert model.identify(create_documents_df(spark, [])).collect() == []
