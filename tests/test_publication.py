"""A published table is whole, old or new, wherever its writer stops. The stops are staged for the test."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.sources import folders, snapshots, versions
from cohortvalue.sources.prediction_tables import LatestPredictions
from cohortvalue.sources.versions import VersionedFolder
from cohortvalue.sources.warehouse import Warehouse
from tests.support import DAY, assert_rows, days_ago

SCHEMA = "part string, amount int"
OLD = [("a", 1), ("b/c=%", 2), (None, 3)]
NEW = [("a", 10), ("d", 40)]

# Maps each publish step to the call that follows it and the expected state if that call fails:
# (patch target, attribute, failing call number, files updated, catalog updated).
FAILURE_POINTS = {
    "nothing written": (snapshots, "partitioned_writer", 1, False, False),
    "rows written": (folders, "write_text", 1, False, False),
    "snapshot written": (folders, "write_text", 2, False, False),
    "marker written": (snapshots.Snapshot, "register", 1, True, False),
    "catalog half done": (snapshots, "partition_spec", 1, True, False),
}


@pytest.fixture
def catalogued(spark, tmp_path):
    database = f"published_{abs(hash(tmp_path))}"
    spark.sql(f"CREATE DATABASE {database}")
    return Warehouse(spark, str(tmp_path), database)


def get_file_mtimes(table):
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(table.path).rglob("*")
        if path.is_file()
    }


@contextmanager
def stopped_after(step):
    target, attribute, failing_call, *_ = FAILURE_POINTS[step]
    calls, original = [], getattr(target, attribute)

    def inject_failure(*args):
        calls.append(args)
        if len(calls) == failing_call:
            raise OSError("stopped")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(target, attribute, inject_failure)
        yield


@pytest.mark.parametrize("step", FAILURE_POINTS)
@pytest.mark.parametrize("is_update", [False, True], ids=["replace", "update"])
def test_publish_is_atomic_at_every_failure_point(spark, catalogued, step, is_update):
    table = catalogued.table("totals", ["part"])
    updated_flags = FAILURE_POINTS[step][-2:]
    table.replace(create_literal_table(spark, OLD, SCHEMA))
    old_snapshot_df = table.read()
    mtimes_before = get_file_mtimes(table)

    def publish():
        new_df = create_literal_table(spark, NEW, SCHEMA)
        return (
            table.update(lambda: new_df, "second")
            if is_update
            else table.replace(new_df)
        )

    with stopped_after(step):
        publish()
    expected = NEW + OLD[1:] * is_update
    for df, is_updated in zip(
        (table.read(), spark.table(table.catalog_name)), updated_flags
    ):
        assert_rows(df, expected if is_updated else OLD)

    publish()
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.catalog_name), expected)
    assert_rows(old_snapshot_df, OLD)
    assert mtimes_before < get_file_mtimes(table)


@pytest.mark.parametrize("step", FAILURE_POINTS)
def test_rerun_merge_is_atomic_across_dates(spark, catalogued, step):
    schema = "inference_date date, predicted_at timestamp_ntz"
    latest = LatestPredictions.within(catalogued, "latest")
    first_run, rerun = (
        [(day, datetime(2025, 1, 2, hour)) for day in (days_ago(1), DAY)]
        for hour in (1, 2)
    )
    latest.merge(create_literal_table(spark, first_run, schema))
    mtimes_before = get_file_mtimes(latest.table)
    with stopped_after(step):
        latest.merge(create_literal_table(spark, rerun, schema))
    for df, is_updated in zip(
        (latest.read(), spark.table(latest.table.catalog_name)),
        FAILURE_POINTS[step][-2:],
    ):
        assert_rows(df, rerun if is_updated else first_run)

    latest.merge(create_literal_table(spark, rerun, schema))
    assert_rows(spark.table(latest.table.catalog_name), rerun)
    assert latest.table.count_publications() == 2 and mtimes_before < get_file_mtimes(
        latest.table
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_earlier_version_can_be_read_and_restored_without_copying(
    spark, catalogued, partition_by
):
    table = catalogued.table("totals", partition_by)
    for rows in (OLD, NEW):
        table.replace(create_literal_table(spark, rows, SCHEMA))
    table.restore(1)
    assert_rows(spark.table(table.catalog_name), OLD)
    assert set(table.read().inputFiles()) == set(table.read_as_of(1).inputFiles())
    for version, rows in enumerate((OLD, NEW, OLD), 1):
        assert_rows(table.read_as_of(version), rows)
    for missing_version in (0, 4):
        with pytest.raises(InputError, match=f"no publication {missing_version}"):
            table.restore(missing_version)


def test_read_changes_returns_only_partitions_added_or_replaced_by_each_version(
    spark, warehouse
):
    table = warehouse.table("totals", ["part"])
    old_df = create_literal_table(spark, OLD, SCHEMA)
    assert table.read_changes(old_df.schema).isEmpty()
    table.replace(old_df)
    with stopped_after("snapshot written"):
        table.update(lambda: old_df)
    table.update(lambda: create_literal_table(spark, NEW, SCHEMA))
    table.restore(1)
    changes = [
        (version, *row)
        for version, rows in enumerate((OLD, NEW, OLD[:1]), 1)
        for row in rows
    ]
    for since in range(5):
        assert_rows(
            table.read_changes(old_df.schema, since),
            [row for row in changes if row[0] > since],
        )
    assert len(table.read_changes(old_df.schema, since=2).inputFiles()) == 1


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_unversioned_table_keeps_its_rows_until_first_commit(
    spark, warehouse, partition_by
):
    table = warehouse.table("totals", partition_by)
    new_df = create_literal_table(spark, NEW, SCHEMA)
    table.append(create_literal_table(spark, OLD, SCHEMA))
    with pytest.raises(InputError, match="written in place"):
        table.update(lambda: new_df)
    with stopped_after("snapshot written"):
        table.replace(new_df)
    for df in (table.read().select(*new_df.columns), table.read(new_df.schema)):
        assert_rows(df, OLD)
    table.replace(table.read(new_df.schema))
    assert_rows(table.read_as_of(1), OLD)


def test_uncommitted_first_version_is_not_visible(spark, warehouse):
    table = warehouse.table("totals")
    df = create_literal_table(spark, OLD, SCHEMA)
    with pytest.raises(OSError), VersionedFolder(
        spark, table.path
    ).publishing() as folder:
        df.write.parquet(folder)
        raise OSError("stopped")
    assert table.read(df.schema).isEmpty()
    with pytest.raises(InputError, match="Nothing has been published"):
        table.read()


def test_update_is_idempotent_and_reads_prune_partitions(spark, warehouse):
    table = warehouse.table("totals", ["part"])
    df = create_literal_table(spark, OLD, SCHEMA)
    table.update(lambda: df, "first")
    for _ in range(2):
        table.update(
            lambda: table.read_partitions(["a"], df.schema).selectExpr(
                "part", "amount + 1 amount"
            ),
            "next",
        )
    assert_rows(table.read(), [("a", 2), *OLD[1:]])
    assert len(table.read_partitions(["b/c=%", "absent"], df.schema).inputFiles()) == 1
    with pytest.raises(InputError, match="published table"):
        table.append(df)


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_supports_empty_data_and_schema_changes(
    spark, catalogued, partition_by
):
    table = catalogued.table("totals", partition_by)
    for rows, schema in (
        (OLD, SCHEMA),
        ([], SCHEMA),
        ([(0.5, "a")], "share double, part string"),
    ):
        table.replace(create_literal_table(spark, rows, schema))
        assert_rows(table.read(), rows)
        assert_rows(spark.table(table.catalog_name), rows)


def test_finds_latest_commit_across_marker_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MARKERS_PER_FOLDER", 4)
    store = VersionedFolder(spark, str(tmp_path))
    assert store.current_folder() is None
    for _ in range(11):
        with store.publishing() as folder:
            assert store.current_folder() != folder
        assert store.current_folder() == folder
    (tmp_path / "_commits" / "00000003").mkdir()
    assert store.current_folder() == folder
