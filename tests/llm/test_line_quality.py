from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from refinery.llm.line_quality import LineRules, clean_lines, line_rejection_reason
from refinery.llm.queries import line_quality
from refinery.llm.statements import WORD_FIGURES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_statement,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

# Synthetic web page lines and their expected rejection reasons.
EXPECTED_REASONS = {
    "The river rose all night, and by morning the bridge was gone.": None,
    'She said: "Stay here."\r': None,
    "Yes.": None,
    "雨が降った。": None,
    f"{generate_text(0, 60)} We changed our privacy policy last year and": None,
    "Home | News | Sport | Weather.": "navigation",
    "Start > Bikes > Road bikes": "navigation",
    "  Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
    "Latest posts": "punctuation",
    "buy$$$ now### cheap%%% pills!!!": "punctuation",
    " ".join(["keyword"] * 40): "punctuation",
}


def test_assigns_expected_rejection_reasons(spark):
    lines_df = create_documents_df(spark, enumerate(EXPECTED_REASONS))
    assert (
        dict(lines_df.select("text", line_rejection_reason(col("text"))).collect())
        == EXPECTED_REASONS
    )


def test_removes_failing_lines_and_rejects_documents_over_max_lost_share(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    menu = " | ".join(generate_text(3, 90).split())
    texts = [
        f"Home | News | Sport\n{first}\n\nAll rights reserved.\n{second}\nHome | News | Sport",
        f"{first}\n{menu}",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate([*texts, first, None])),
        "kept",
        "N_WORDS",
        "_words",
        "line",
    )
    cleaned, mostly_removed, too_short, null_text = (
        clean_lines(docs_df).orderBy("doc_id").collect()
    )
    assert (
        cleaned.kept
        and cleaned.clean_text == f"{first}\n{second}"
        and cleaned["_words"] == "theirs"
    )
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_dup_lines,
    ) == (1, 1, 1)
    assert (
        not mostly_removed.kept
        and not mostly_removed.base_failed
        and mostly_removed.lost_share > 0.7
    )
    assert not too_short.kept and too_short.base_failed and too_short.lost_share == 0
    assert (
        null_text.kept,
        null_text.n_words,
        null_text.clean_text,
        null_text.lost_share,
    ) == (False, 0, "", 0)


def test_thresholds_are_inclusive(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e f.\na b c g h ij")])
    assert (
        clean_lines(docs_df, LineRules(min_words=12, max_lost_share=0.5)).first().kept
    )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_metrics_match_reference_sql(spark, data_root, tmp_path, source):
    folder = f"{data_root}/sf0.001" if source == "sample" else str(tmp_path)
    if source == "awkward":
        repetitive_texts = [
            "a a a",
            "a a a a",
            "a b c x a b c",
            "#1 <b>\n \n \n#1 <b>\n#1 <b>\r",
        ]
        texts = [*EDGE_CASE_TEXTS, *repetitive_texts, generate_text(4, 30_000)]
        create_documents_df(
            spark, [*enumerate(texts), (None, "a"), (None, "a")]
        ).write.parquet(f"{folder}/documents.parquet")
    result_df = line_quality(spark, folder)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Exchange", "Generate")
    )
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        run_statement(WORD_FIGURES, folder, "documents"),
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(create_documents_df(spark, [])).collect() == []
