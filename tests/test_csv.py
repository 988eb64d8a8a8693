"""Tests for reading CSV files with mixed schemas and for lossless CSV export."""

import csv
import io
import math
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from cohortvalue.columns import MEASURES
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.functions.numeric import to_number
from cohortvalue.plans import publishing
from cohortvalue.queries.predictions import csv_folder_calibration, csv_folder_ingest
from cohortvalue.sources import schemas
from cohortvalue.sources.csv_files import read_csv_archive, read_csv_folder, parse_date
from cohortvalue.sources.quoted_lines import join_records
from tests.support import DAY, assert_rows, days_ago, recorded_plans, table

# Synthetic test data with deliberate edge cases and malformed records.
EDGE_CASE_FILES = {
    "plain.csv": 'a,b\n1,"x, ""y"""\n\n, padded \n2\n3,back\\slash,surplus\n4,"two\nlines"\n5,5" wide\n6,""',
    "windows copy.csv": '\N{BYTE ORDER MARK}"B",unused,A\r\nü,0,7\r\n#8,0,\r\n',
    "narrow.csv": "b\n9\n",
    "header only.csv": "a,b\n",
    "leftover.csv.bak": "a,b\n0,0\n",
}
EDGE_CASE_RECORDS = [
    ("plain.csv", "1", 'x, "y"'),
    ("plain.csv", None, " padded "),
    ("plain.csv", "2", None),
    ("plain.csv", "3", "back\\slash"),
    ("plain.csv", "4", "two\nlines"),
    ("plain.csv", "5", '5" wide'),
    ("plain.csv", "6", None),
    ("windows copy.csv", "7", "ü"),
    ("windows copy.csv", None, "#8"),
    ("narrow.csv", None, "9"),
]


@pytest.fixture(scope="module")
def stored_files(inputs):
    return dict(inputs.read("prediction_files", schemas.FILE_ARCHIVE).collect())


def write_folder(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def parse_expected_records(files):
    for name, text in files.items():
        header, *records = csv.reader(io.StringIO(text, newline=""))
        for record in filter(None, records) if name.endswith(".csv") else ():
            yield {
                "file_name": name,
                **{
                    column.lower(): value or None
                    for column, value in zip(header, record)
                },
            }


def parse_float_or_zero(text):
    try:
        return float(text) if math.isfinite(float(text)) else 0.0
    except (TypeError, ValueError):
        return 0.0


def test_archive_and_folder_readers_parse_edge_cases_identically(spark, tmp_path):
    archive_df = create_literal_table(
        spark, EDGE_CASE_FILES.items(), schemas.ddl(schemas.FILE_ARCHIVE)
    )
    folder = write_folder(tmp_path, EDGE_CASE_FILES)
    for files in (
        read_csv_archive(archive_df, ["a", "b"]),
        read_csv_folder(spark, folder, ["a", "b"]),
    ):
        assert_rows(files.records, EDGE_CASE_RECORDS)
        assert files.files.count() == 4


@pytest.fixture
def range_bytes(spark):
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("size", [3, 16])
def test_edge_cases_parse_identically_with_small_input_splits(
    spark, tmp_path, range_bytes, size
):
    range_bytes(size)
    folder = write_folder(
        tmp_path,
        EDGE_CASE_FILES
        | {"late header.csv": "\r\n" * 9 + "b\n0", "blank.csv": "\n" * 9},
    )
    files = read_csv_folder(spark, folder, ["a", "b"], large_file_bytes=4)
    assert_rows(files.records, [*EDGE_CASE_RECORDS, ("late header.csv", None, "0")])


def test_large_multiline_file_is_scanned_once_in_parallel(spark, tmp_path, range_bytes):
    rng = random.Random(6)
    buffer = io.StringIO(newline="")
    tokens = ["x", "é", ",", '"', "\n", "\r\n", '",', "\n\n"]
    fields = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(4000)]
    records = [
        *zip(fields[::2], fields[1::2]),
        ("across ranges", "no quote here\n" * 900),
        ("last", "one"),
    ]
    csv.writer(buffer).writerows([("b", "A"), *records])
    folder = write_folder(
        tmp_path,
        {"large.csv": buffer.getvalue() + '5" wide,6" high\n7" deep,"and\nmore"'},
    )
    records += [('5" wide', '6" high'), ('7" deep', "and\nmore")]

    range_bytes(2000)
    with recorded_plans(spark) as plans:
        actual = (
            read_csv_folder(spark, folder, ["b", "a"], large_file_bytes=10_000)
            .records.drop("file_name")
            .collect()
        )
    assert_rows(actual, records)
    assert spark.read.text(folder).rdd.getNumPartitions() > 20
    assert sum("FileScan text" in plan and "> 10000" in plan for plan in plans) == 1


def test_unterminated_quote_raises(spark, tmp_path):
    lines_df = spark.read.text(
        write_folder(tmp_path, {"broken.csv": 'a\n"' + "x\n" * 50})
    )
    with pytest.raises(PySparkException, match="broken.csv does not end"):
        join_records(lines_df, max_record_lines=20).collect()


def test_empty_file_has_no_records(spark):
    archive_df = create_literal_table(
        spark,
        [("empty.csv", ""), ("blank.csv", "\n\n")],
        schemas.ddl(schemas.FILE_ARCHIVE),
    )
    assert read_csv_archive(archive_df, ["a"]).records.isEmpty()


def test_numbers_and_dates_are_parsed_strictly(spark):
    numbers = {" -1.5 ": -1.5, "1e-05": 1e-5, "+.5": 0.5, "3.": 3.0}
    dates = {"2025-01-01": DAY, "2025-01-01 23:59:59": DAY}
    invalid = [
        "nan",
        "Infinity",
        "1e999",
        "12,50",
        "1d",
        "0x10",
        "",
        "2025-02-30",
        "2025-1-1",
        "2025-01-01 noon",
    ]
    text_df = create_literal_table(
        spark, [(text,) for text in (*numbers, *dates, *invalid)], "text string"
    )
    expected = [
        (text, numbers.get(text), dates.get(text))
        for text in (*numbers, *dates, *invalid)
    ]
    assert_rows(text_df.select("text", to_number("text"), parse_date("text")), expected)


def test_ingest_matches_csv_module_and_quarantines_invalid_dates(
    spark, data_dir, stored_files, warehouse, tmp_path
):
    valid_rows, quarantined_rows = [], []
    for record in parse_expected_records(stored_files):
        try:
            record["report_date"] = datetime.fromisoformat(
                record.get("report_date") or ""
            ).date()
        except ValueError:
            quarantined_rows.append((record["file_name"], record.get("report_date")))
        else:
            record |= {name: parse_float_or_zero(record.get(name)) for name in MEASURES}
            valid_rows.append(
                [
                    record.get(name)
                    for name in ("file_name", *publishing.INGESTED_COLUMNS)
                ]
            )
    assert_rows(csv_folder_ingest(spark, data_dir), valid_rows)

    files = read_csv_folder(
        spark,
        write_folder(tmp_path, stored_files),
        publishing.INGESTED_COLUMNS,
        multiline=False,
    )
    outcome = publishing.ingest_files(files, warehouse)
    assert_rows(outcome.result, valid_rows)
    assert_rows(
        warehouse.table(publishing.QUARANTINE_TABLE)
        .read()
        .select("file_name", "report_date"),
        quarantined_rows,
    )
    n_files = sum(name.endswith(".csv") for name in stored_files)
    assert_rows(
        outcome.reports["Files and records"],
        [(n_files, len(valid_rows), len(quarantined_rows))],
    )


def test_calibration_aggregates_records_from_all_files(
    spark, data_dir, stored_files, tmp_path
):
    totals = defaultdict(lambda: [0.0, 0.0])
    for record in parse_expected_records(stored_files):
        for horizon in (
            (8, 100) if record.get("channel_group") and record.get("user_type") else ()
        ):
            for index, prefix in enumerate(("eur", "expected")):
                amount = parse_float_or_zero(
                    record.get(f"{prefix}_proceeds_d{horizon}")
                )
                totals[horizon, record["channel_group"], record["user_type"]][
                    index
                ] += amount
    write_folder(tmp_path / "prediction_files", stored_files)
    for input_dir in (data_dir, str(tmp_path)):
        actual = [row[:5] for row in csv_folder_calibration(spark, input_dir).collect()]
        assert_rows(actual, [(*key, *amounts) for key, amounts in totals.items()])


def test_export_round_trip_is_lossless(spark, warehouse):
    names = [
        'a,"b"',
        "back\\",
        '\\"',
        "  padded ",
        "two\nlines",
        "win\r\ndows",
        "lone\rreturn",
        "#hash",
        "ü😀",
        "null",
    ]
    records = [
        {"user_id": name, "campaign_name": name, "eur_proceeds_d8": 1 / 3}
        for name in (*names, '"', '""', None)
    ]
    df = table(
        spark,
        schemas.PREDICTIONS,
        records,
        predicted_at=datetime(2025, 1, 2, 3, 4, 5, 678901),
    )
    assert_rows(
        warehouse.read_csv(warehouse.export_csv(df, "odd"), df.schema),
        df.collect(),
        tolerance=0,
    )


def test_reexporting_a_date_overwrites_only_that_date(spark, warehouse):
    def export_dates(*days):
        df = table(
            spark,
            schemas.PREDICTIONS,
            [{"inference_date": day, "user_id": ""} for day in days],
        )
        return publishing.export_by_date(df, warehouse).result.select(
            "export_name", "n_rows", "n_users"
        )

    assert export_dates().isEmpty()
    export_dates(DAY, DAY, DAY, days_ago(1))
    assert_rows(
        export_dates(DAY, DAY),
        [("predictions_2025-01-01", 2, 0), ("predictions_2024-12-31", 1, 0)],
    )
