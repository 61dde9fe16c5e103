"""Tests for CSV ingestion and export. The malformed lines are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from shoplake.plans.landing import quarantine_bad_lines
from shoplake.schemas import EVENT_FIELDS
from shoplake.session import create_local_dataframe
from shoplake.sources.csv_files import csv_export, read_export
from shoplake.sources.lake import table_scan
from shoplake.sources.landing import parse_by_header, detect_header_drift, read_lines
from tests.support import (
    assert_same_rows,
    to_multiset,
    collect_by_key,
    make_raw_table,
    setting,
)

CSV_HEADER = ",".join(EVENT_FIELDS)


def make_landing_lines(spark, **files):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
        if line is not None
    ]
    return create_local_dataframe(
        spark, rows, "file_path string, line_no bigint, line_text string"
    )


@pytest.mark.parametrize("rows_per_file", [50, 10_000])
def test_export_round_trips_edge_case_values(spark, tmp_path, rows_per_file):
    rng = random.Random(4)
    special_tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "é",
        "e\u0301",
        "\ufeff",
        "🛒",
        "a",
        "null",
    ]
    texts = [
        *special_tokens,
        '""',
        "x" * 100_000,
        *(
            "".join(rng.choices(special_tokens, k=rng.randint(1, 6)))
            for _ in range(600)
        ),
    ]
    rows = [
        {"user_id": n, "action": text, "error": text} for n, text in enumerate(texts)
    ]
    rows += [
        {},
        {},
        {
            "timestamp": datetime(2026, 3, 8, 2, 30, 0, 123456),
            "lat": 1e-7,
            "long": float("-inf"),
        },
    ]
    rows += [
        {
            "timestamp": datetime(1, 1, 1),
            "lat": float("nan"),
            "is_login": False,
            "user_id": -(2**63),
        }
    ]
    events = make_raw_table(spark, "clickstream", rows).select(*EVENT_FIELDS)

    csv_export(events, str(tmp_path), rows_per_file=rows_per_file)
    assert_same_rows(read_export(spark, str(tmp_path)).toArrow(), events.toArrow())
    assert all(
        file.read_bytes().startswith(f"{CSV_HEADER}\n".encode())
        for file in Path(tmp_path).glob("*.csv")
    )


def test_nulls_and_empty_strings_are_exported_as_empty_fields(spark, tmp_path):
    csv_export(make_raw_table(spark, "clickstream", [{"action": ""}]), str(tmp_path))
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        f"{CSV_HEADER}\n{',' * 19}\n"
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 9 else "" for n in range(1, 501)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    (tmp_path / "short.csv").write_text("only\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "600"):
        actual = to_multiset(read_lines(spark, str(tmp_path)), "line_no", "line_text")
    assert actual == dict.fromkeys([*enumerate(lines, 1), (1, "only")], 1)


def test_fields_are_parsed_using_per_file_headers(spark):
    lines = make_landing_lines(
        spark,
        swapped=[
            "browser,os,ip_address,ip,unknown,user_id",
            'Skimmo,"Nuvo, OS",first,second,x,7,extra',
            "  ",
            "Telvo",
        ],
        log=["user_id,os", "2.0, Wendo "],
        headless=[None, "1,2,3"],
    )
    assert to_multiset(
        parse_by_header(lines), "file_path", "user_id", "os", "browser", "ip"
    ) == {
        ("swapped", 7, "Nuvo, OS", "Skimmo", "first"): 1,
        ("swapped", None, None, "Telvo", None): 1,
        ("log", None, " Wendo ", None, None): 1,
        ("headless", None, None, None, None): 1,
    }


def test_every_record_is_accepted_or_quarantined_with_first_validation_error(
    spark, lake
):
    header = "timestamp,user_id,product_id"
    invalid_lines = {
        header: "header",
        "1,2": "field_count",
        "soon,x,3": "timestamp",
        ",2.0,x": "user_id",
        ",,sku-3": "product_id",
    }
    valid_lines = ["2026-01-01T00:00:00.5,-1,", ',"2",']
    lines = make_landing_lines(
        spark,
        narrow=[header, *invalid_lines, " ", *valid_lines],
        headless=[None, ",,", "," * 19],
    )
    quarantine_bad_lines(lines, lake.bronze("good"), lake.bronze("bad"))
    assert collect_by_key(
        table_scan(lake.bronze("bad")), "line_text", "reason"
    ) == invalid_lines | {",,": "field_count"}
    assert to_multiset(table_scan(lake.bronze("good")), "line_text") == {
        (line,): 1 for line in (*valid_lines, "," * 19)
    }


def test_header_drift_reports_missing_moved_renamed_and_extra_columns(spark):
    lines = make_landing_lines(
        spark,
        right=[CSV_HEADER],
        short=[CSV_HEADER.removesuffix(",error")],
        odd=[CSV_HEADER.replace("os,browser", "browser,OS") + ",note"],
    )
    assert to_multiset(detect_header_drift(lines)) == {
        ("short", 20, "error", None, "missing"): 1,
        ("odd", 9, "os", "browser", "moved"): 1,
        ("odd", 10, "browser", "OS", "renamed"): 1,
        ("odd", 21, None, "note", "extra"): 1,
    }
