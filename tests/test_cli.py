"""End-to-end CLI tests, from text extracts to reports."""

from __future__ import annotations

import pytest

from refinery import model
from refinery.cli import main
from tests.support import assert_same_rows, write_source


def test_failed_load_exits_nonzero_and_can_be_resumed(warehouse, tmp_path, capsys):
    source_dir = write_source(tmp_path / "source", {model.RAW_PRODUCTS: None})
    assert (
        main(["refresh", warehouse.root, source_dir, "--as-of", "2025-01-06 12:00"])
        == 1
    )
    assert "bronze.crm_prd_info failed" in capsys.readouterr().err

    assert main(["resume", warehouse.root, write_source(tmp_path / "source")]) == 0
    assert "kept" in capsys.readouterr().out
    assert main(["check", warehouse.root, "--only", "dq_country_domain"]) == 0
    assert "United States" in capsys.readouterr().out


def test_inspect_lists_rejects_without_loading(spark, tmp_path):
    # The second data line intentionally has an invalid date.
    source_dir = write_source(
        tmp_path / "source",
        {model.RAW_DEMOGRAPHICS: "CU1,1980-05-31,F\nCU2,1980-04-31,M\n"},
    )
    assert (
        main(["inspect", source_dir, "--rejects", "--output", str(tmp_path / "bad")])
        == 0
    )
    rejects_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "line_no", "reason", "column_name"
    )
    assert_same_rows(rejects_df, [(3, "bad_type", "bdate")])


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert (
        "report_monthly_sales        The monthly sales trend."
        in capsys.readouterr().out
    )
