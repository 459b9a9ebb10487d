"""Tests for reading text extracts. All malformed lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from refinery import Snapshot, model
from refinery.plans.bronze import load_bronze
from refinery.plans.deliveries import read_extract_lines
from refinery.session import create_local_df, settings
from refinery.sources.archive import restore_extracts
from refinery.sources.extracts import ExtractReader, parse_lines
from tests.support import assert_same_rows, get_physical_plan

LOCATIONS_EXTRACT = model.EXTRACT_BY_TABLE[model.RAW_LOCATIONS]


@pytest.fixture
def deliver(tmp_path):
    def write_extract(name: str, content: bytes) -> str:
        path = tmp_path / "source" / LOCATIONS_EXTRACT.path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        return str(tmp_path / "source")

    return write_extract


def test_parse_lines_reports_leftmost_error(spark):
    expected_errors = {
        " +007 ,k,n,-0,M,2024-02-29, 2024-01-01 23:59:59 \r": (None, None),
        f",{'𠮷' * 50},,,,,": (None, None),
        "": ("field_count", None),
        "x,k,n,1,M,,,": ("field_count", None),
        f"1,{'k' * 51},n,x,M,,": ("too_wide", "prd_key"),
        f"1.0,{'k' * 51},n,1,M,,": ("bad_type", "prd_id"),
        "1,k,n, ,M,,": ("bad_type", "prd_cost"),
        "1,k,n,2147483648,M,,": ("bad_type", "prd_cost"),
        "1,k,n,1,M,2023-02-29,": ("bad_type", "prd_start_dt"),
        "1,k,n,1,M,,2024-01-01T10:00:00": ("bad_type", "prd_end_dt"),
        "1,k,n,1,M,,2024-01-01\r\r": ("bad_type", "prd_end_dt"),
    }
    parsed_df = parse_lines(
        create_local_df(spark, zip(expected_errors), "line_text string"),
        model.RAW_PRODUCTS,
    )
    assert {
        row.line_text: (row.reason, row.column_name) for row in parsed_df.collect()
    } == expected_errors
    valid_df = parsed_df.filter("prd_id = 7").select(model.RAW_PRODUCTS.columns)
    assert_same_rows(
        valid_df,
        [
            (
                7,
                "k",
                "n",
                0,
                "M",
                datetime(2024, 2, 29),
                datetime(2024, 1, 1, 23, 59, 59),
            )
        ],
    )


def test_parse_lines_supports_custom_separator(spark):
    parsed_df = parse_lines(
        create_local_df(spark, [("a,b|c",)], "line_text string"),
        model.RAW_LOCATIONS,
        separator="|",
    )
    assert_same_rows(parsed_df.select("cid", "cntry", "reason"), [("a,b", "c", None)])


def test_skips_only_first_line_of_each_file_as_header(warehouse, deliver):
    deliver(
        "a.csv",
        '\ufeffcntry,cid\r\n"1", DE\r\n\r\ncid,cntry\r\n2,\r\n3,a\rb\r\r\n4,last'.encode(),
    )
    deliver("b.csv", b"\n5,after an empty header\n")
    deliver("c.csv", b"cid,cntry\n")
    source_dir = deliver("older/d.csv.gz", gzip.compress(b"cid,cntry\n6,packed\n"))
    load_bronze(warehouse, source_dir, extracts=[LOCATIONS_EXTRACT])

    rows_a = [
        ('"1"', " DE"),
        ("cid", "cntry"),
        ("2", None),
        ("3", "a\rb\r"),
        ("4", "last"),
    ]
    assert_same_rows(
        warehouse.read(LOCATIONS_EXTRACT.table),
        [*rows_a, ("5", "after an empty header"), ("6", "packed")],
    )
    assert_same_rows(
        warehouse.read(model.REJECTS).select("line_no", "line_text"), [(3, "\r")]
    )


def test_large_file_is_read_in_splits_with_exact_line_numbers(
    spark, warehouse, deliver
):
    lines = [
        f"bad {line_no}" if line_no % 97 == 0 else f"{line_no},DE"
        for line_no in range(1, 3001)
    ]
    source_dir = deliver("0008.csv", "\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = ExtractReader(spark).read(f"{source_dir}/{LOCATIONS_EXTRACT.path}")
        assert lines_df.rdd.getNumPartitions() > 10
        assert "Exchange" not in get_physical_plan(lines_df)
        [result] = load_bronze(warehouse, source_dir, extracts=[LOCATIONS_EXTRACT])

    bad_line_numbers = range(97, 3001, 97)
    assert (result.row_count, result.rejected) == (
        2999 - len(bad_line_numbers),
        len(bad_line_numbers),
    )
    rejects_df = warehouse.read(model.REJECTS).select("file_id", "line_no", "line_text")
    assert_same_rows(
        rejects_df, [(8, line_no, f"bad {line_no}") for line_no in bad_line_numbers]
    )


def test_archive_round_trips_through_file_chunks(spark, awkward, tmp_path):
    archive_df = Snapshot(spark, awkward).read(model.LINE_ARCHIVE)
    restore_extracts(archive_df, str(tmp_path), lines_per_piece=25)
    restored_df = (
        read_extract_lines(spark, str(tmp_path))
        .filter("line_no > 1")
        .select(archive_df.columns)
    )
    assert_same_rows(
        restored_df, archive_df.filter("line_no > 1 AND source_path != 'crm/notes.csv'")
    )


def test_only_first_file_chunk_has_header(warehouse, deliver):
    deliver("file_id=1/first_line=1/piece", b"cid,cntry\n1,DE\n")
    source_dir = deliver("file_id=1/first_line=3/piece", b"2,US\nbad\n")
    load_bronze(warehouse, source_dir, extracts=[LOCATIONS_EXTRACT])
    assert_same_rows(
        warehouse.read(LOCATIONS_EXTRACT.table), [("1", "DE"), ("2", "US")]
    )
    assert_same_rows(
        warehouse.read(model.REJECTS).select("file_id", "line_no"), [(1, 4)]
    )


def test_valid_load_clears_previous_rejects(warehouse, deliver):
    load_bronze(
        warehouse,
        deliver("a.csv", b"cid,cntry\n1,DE\nbad\n"),
        extracts=[LOCATIONS_EXTRACT],
    )
    load_bronze(
        warehouse, deliver("a.csv", b"cid,cntry\n"), extracts=[LOCATIONS_EXTRACT]
    )
    assert (
        warehouse.count(LOCATIONS_EXTRACT.table) == warehouse.count(model.REJECTS) == 0
    )
