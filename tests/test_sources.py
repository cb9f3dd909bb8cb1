"""Tests for loading CSV files and spend exports. The malformed lines are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from funnelmart import schemas
from funnelmart.functions.casts import MissingColumnsError
from funnelmart.sinks.warehouse import RAW
from funnelmart.sources import (
    Sources,
    corrections,
    csv_folders,
    csv_lines,
    spend_exports,
)
from funnelmart.sources.profile import profile_columns
from tests.support.compare import assert_rows_equal, assert_tables_equal
from tests.support.faults import (
    configured,
    list_data_files,
    stopped_before_noting,
    stopped_while_overwriting,
)
from tests.support.rows import accounts, day, make_exports_df, make_df

HEADER = "account_id,account_name,industry,employee_count,client_id"
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def write_files(folder: Path, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def parse(spark, schema, lines):
    numbered_lines = [
        ("f", line_no, line) for line_no, line in enumerate(lines, start=2)
    ]
    return (
        csv_lines.parse_lines(make_df(spark, LINES_SCHEMA, numbered_lines), schema)
        .orderBy("line_no")
        .collect()
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    names = [
        *[
            "a,b",
            'say "hi"',
            '"',
            '""',
            "back\\",
            '\\"',
            "two\nlines",
            "\n",
            "a\n\nb",
            "tab\t",
        ],
        *[
            " padded ",
            " ",
            "#1",
            "Ärzte 😀",
            "NULL",
            "\\N",
            "x" * 70_000,
            "cr\rlf\r\n",
            "a\0b",
        ],
        None,
    ]
    accounts_df = accounts(
        spark, *(dict(account_id=n, account_name=n, client_id=n) for n in names)
    )
    csv_folders.write_csv(accounts_df, str(tmp_path / "csv"))
    assert_tables_equal(
        csv_folders.read_csv(spark, str(tmp_path / "csv"), schemas.ACCOUNTS),
        accounts_df,
    )


def test_read_csv_handles_different_line_endings_and_quoting(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        unix=f"{HEADER}\na1,One,Media,2.5,c1\n\n",
        windows=f'\ufeff{HEADER}\r\n"a2","",,"7",\r\na3,Three,,,c3',
        only_header=f"{HEADER}\n",
    )
    assert_rows_equal(
        csv_folders.read_csv(spark, folder, schemas.ACCOUNTS),
        [
            ("a1", "One", "Media", 3, "c1"),
            ("a2", None, None, 7, None),
            ("a3", "Three", None, None, "c3"),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\na2,Two,Media,5",
        f"{HEADER}\na2,Two,Media,5,c1,extra",
        f'{HEADER}\na2,Two,Media,"1,400",c1',
        f'{HEADER}\na2,"Tw"o,Media,5,c1',
        "client_id,account_name,industry,employee_count,account_id\nc1,Two,Media,5,a2",
        f'{HEADER}\na1,One,M,5,"c1\na2,Two,M,5,c1\na3,Three,M,5,c1\n',
        f'{HEADER}\n"a1","One","M","5","cli',
        f'{HEADER}\na1,O"ne,M,5,c1',
        f'{HEADER}\na1,One,M,5,c"1\na2,Two,M,5,c"1',
    ],
    ids="short long bad_number bad_quoting other_header unclosed cut stray two_strays".split(),
)
def test_malformed_file_fails_load_and_leaves_table_unchanged(
    spark, tmp_path, warehouse, text
):
    valid_dir = write_files(tmp_path / "good", first=f"{HEADER}\na1,One,Media,5,c1")
    csv_folders.load_csv_folders({"accounts": valid_dir}, warehouse)
    malformed_dir = write_files(tmp_path / "bad", second=text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_folders.load_csv_folders({"accounts": malformed_dir}, warehouse)
    assert_rows_equal(spark.table("raw_accounts"), [("a1", "One", "Media", 5, "c1")])


def test_read_csv_handles_mixed_line_endings_and_records_spanning_splits(
    spark, tmp_path
):
    names = ["\n".join(["x", 'a "b"\r', ""] * (n % 9)) or None for n in range(200)]
    escaped_names = ((name or "").replace('"', '""') for name in names)
    records = (
        f'a{n},"{name}",,,c1' + "\r" * (n % 2) for n, name in enumerate(escaped_names)
    )
    folder = write_files(tmp_path / "in", mixed="\n".join([HEADER, *records]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = csv_folders.read_csv(spark, folder, schemas.ACCOUNTS)
    assert_rows_equal(
        actual_df, [(f"a{n}", name, None, None, "c1") for n, name in enumerate(names)]
    )


def test_load_leaves_no_data_files_in_checkpoint_dir(spark, tmp_path, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    folder = write_files(tmp_path / "in", first=f'{HEADER}\na1,"O\nne",Media,5,c1')
    csv_folders.load_csv_folders({"accounts": folder}, warehouse)
    assert set(checkpoint_dir.rglob("part-*")) <= files_before


def test_parse_lines_enforces_quoting_and_field_count(spark):
    expected_outcomes = {
        'k1,2026-01-01,"1"\r': "loaded",
        ",,": "loaded",
        '"a,""b""",,': "loaded",
        '"' + 'long""' * 50_000 + '",,': "loaded",
        "": "skipped",
        "\r": "skipped",
        " ": "bad_shape",
        "k1,,,": "bad_shape",
        'k"1,,': "bad_shape",
        '"k1,,': "bad_shape",
        '"k"1,,': "bad_shape",
        ' "k1",,': "bad_shape",
        "k1,,1\r\r": "bad_value",
    }
    parsed_rows = parse(spark, schemas.AD_SPEND, expected_outcomes)
    assert [row.outcome for row in parsed_rows] == list(expected_outcomes.values())
    assert [row.campaign_id for row in parsed_rows[:4]] == [
        "k1",
        None,
        'a,"b"',
        'long"' * 50_000,
    ]


def test_parse_lines_accepts_only_valid_iso_dates_and_plain_decimals(spark):
    invalid_dates = [
        "2025-02-29",
        "2026-1-01",
        "01/02/2026",
        "2026-01-01 ",
        "0000-01-01",
        "２０２６-01-01",
    ]
    invalid_numbers = [
        "1e3",
        "+1",
        ".5",
        "1.",
        " 1",
        "NaN",
        "--1",
        "1" + "0" * 22,
        "9" * 22 + ".9999995",
    ]
    lines = [f"k,{text}," for text in invalid_dates] + [
        f"k,,{text}" for text in invalid_numbers
    ]
    rejected_rows = parse(spark, schemas.AD_SPEND, lines)
    assert {row.outcome for row in rejected_rows} == {"bad_value"}

    (row,) = parse(spark, schemas.AD_SPEND, ["k,2024-02-29,-0.0000005" + "0" * 60])
    assert (row.spend_date, row.actual_spend) == (
        day("2024-02-29"),
        Decimal("-0.000001"),
    )


def test_load_lines_quarantines_rejected_lines_and_is_idempotent(spark, warehouse):
    lines = [HEADER, "a1,One,,2.4999999,c1", "a2,Two", "", "a3,Three,,many,c1"]
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        [("f.csv", n, text) for n, text in enumerate(lines, start=1)],
    )
    for _ in range(2):
        loaded_df = csv_lines.load_lines(lines_df, "accounts", warehouse)
    assert_rows_equal(loaded_df, [("f.csv", "a1", "One", None, 2, "c1")])
    assert_rows_equal(
        spark.table("quarantine_accounts"),
        [("f.csv", 3, lines[2], "bad_shape"), ("f.csv", 5, lines[4], "bad_value")],
    )


@pytest.mark.parametrize("stop", [stopped_before_noting, stopped_while_overwriting])
def test_first_valid_correction_is_applied_exactly_once_after_interruption(
    spark, warehouse, stop
):
    lines = [HEADER, "a1,One,,1,c1", "a2,Two", "a3,Three"]
    lines_df = make_df(
        spark, LINES_SCHEMA, [("f", n, text) for n, text in enumerate(lines, start=1)]
    )
    csv_lines.load_lines(lines_df, "accounts", warehouse)
    files_before = list_data_files(warehouse.table(RAW, "accounts"))
    candidates = [
        (2, "a1,Loaded,,9,c1"),
        (3, "still bad"),
        (3, "a2,Two,,2,c1"),
        (3, "a2,Late,,7,c1"),
    ]
    corrections_df = make_df(
        spark,
        f"correction_id bigint, feed string, {LINES_SCHEMA}, submitted_at timestamp_ntz",
        [
            (n, "accounts", "f", *candidate, "2026-04-01")
            for n, candidate in enumerate(candidates)
        ],
    )
    with stop(warehouse.table("quarantine", "accounts")):
        corrections.reload_quarantined(corrections_df, "accounts", warehouse)
    corrections.reload_quarantined(corrections_df, "accounts", warehouse)

    assert_rows_equal(
        spark.table("raw_accounts").select("account_name"), [("One",), ("Two",)]
    )
    assert_rows_equal(spark.table("quarantine_accounts").select("line_no"), [(4,)])
    assert files_before < list_data_files(warehouse.table(RAW, "accounts"))


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    files = {
        "big file+1": [f"line {n}\r" * (n % 7 > 0) for n in range(2000)],
        "small": ["x", "y"],
    }
    folder = write_files(
        tmp_path / "in", **{name: "\n".join(lines) for name, lines in files.items()}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual_df = csv_lines.read_lines(spark, folder)
    assert_rows_equal(
        actual_df,
        [
            (f"{name}.csv", n, line)
            for name in files
            for n, line in enumerate(files[name], start=1)
        ],
    )


def test_redelivered_export_overwrites_previous_version(spark, warehouse):
    monday, tuesday = (
        dict(export_date=f"2026-03-0{n}", actual_spend=n) for n in (2, 3)
    )
    corrected_df = make_exports_df(spark, tuesday | dict(actual_spend=30))
    table = warehouse.table(RAW, "ad_spend")
    spend_exports.ingest_exports(
        make_exports_df(spark, monday, monday, tuesday, tuesday), warehouse
    )
    with stopped_while_overwriting(table):
        spend_exports.ingest_exports(corrected_df, warehouse)
    spend_exports.ingest_exports(corrected_df, warehouse)
    assert_rows_equal(table.snapshot().select("actual_spend"), [(2,), (2,), (30,)])


def test_export_with_missing_column_is_rejected(spark, tmp_path):
    make_exports_df(spark, {}).drop("actual_spend").write.parquet(
        str(tmp_path / "export")
    )
    with pytest.raises(MissingColumnsError, match="actual_spend"):
        spend_exports.read_exports(spark, str(tmp_path / "export"))


@pytest.mark.parametrize("column", ["campaign_id", "spend_date", "actual_spend"])
def test_readers_accept_nulls_but_reject_missing_column_in_later_file(
    spark, tmp_path, column
):
    folder = tmp_path / "raw_ad_spend.parquet"
    valid_table = make_exports_df(spark, {column: None}).toArrow()
    folder.mkdir()
    readers = (
        lambda: spend_exports.read_exports(spark, str(folder)),
        lambda: Sources.in_folder(spark, str(tmp_path)).table("raw_ad_spend"),
    )
    pq.write_table(valid_table, folder / "1.parquet")
    assert [read().count() for read in readers] == [1, 1]
    pq.write_table(valid_table.drop_columns(column), folder / "2.parquet")
    for read in readers:
        with pytest.raises(
            MissingColumnsError, match=f"2.parquet lacks the columns {column}"
        ):
            read()


def test_profile_counts_code_points_and_exact_distinct_values(spark):
    df = make_df(
        spark, "name string, note string, n int", [("é😀", None, 1), ("É", None, 1)]
    )
    assert_rows_equal(
        profile_columns(df),
        [("name", 2, 0, 2, 3), ("note", 2, 2, 0, 0), ("n", 2, 0, 1, None)],
    )
    assert_rows_equal(
        profile_columns(df.select("name").limit(0)), [("name", 0, 0, 0, 0)]
    )
