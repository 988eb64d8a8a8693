"""Job output storage: named Parquet tables and CSV exports under a single output directory."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table, partitioned_writer
from cohortvalue.runtime import new_shared_path
from cohortvalue.sources import folders
from cohortvalue.sources.snapshots import Snapshot, partition_spec, read_changes
from cohortvalue.sources.versions import VERSION_COLUMN, VersionedFolder

# Standard CSV: double embedded quotes, preserve backslashes and surrounding whitespace, and keep microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for run timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_timestamp_suffix(name: str, run_at: datetime) -> str:
    """Append the run timestamp to an export name."""
    return f"{name}_{run_at:%Y%m%d_%H%M%S_%f}"


@dataclass(frozen=True)
class Table:
    """A Parquet table in a directory, also registered in the catalog when it has a ``catalog_name``.

    A table written in place with ``append`` and ``replace_partitions`` is a plain Parquet directory. A table written
    with ``replace`` and ``update`` is versioned and must be read through this class or the catalog. Its commits
    (publications) are numbered from 1, and each remains readable until its files are expired.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    catalog_name: str | None = None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. If ``schema`` is given, a table that is missing or has no files yet is read as empty."""
        if snapshot := self.snapshot():
            return snapshot.read(self._versions, schema)
        # Fall back to the unversioned data until the first commit completes.
        paths = self._plain_paths() if self._versions.is_started() else [self.path]
        reader = self.spark.read.option("basePath", self.path)
        if schema is None:
            if not paths:
                raise InputError(f"Nothing has been published yet as {self.path}.")
            return reader.parquet(*paths)
        if not paths or not folders.path_exists(self.spark, self.path):
            return create_literal_table(self.spark, [], schema)
        return reader.schema(schema).parquet(*paths).select(*schema.names)

    def read_partitions(self, values: Iterable[date], schema: StructType) -> DataFrame:
        """Read the given values of the first partition column, without listing the rest of the table."""
        if snapshot := self.snapshot():
            return snapshot.read(self._versions, schema, values)
        names = (f"{self.partition_by[0]}={value}" for value in values)
        paths = [
            f"{self.path}/{name}"
            for name in folders.filter_existing_names(self.spark, self.path, names)
        ]
        if not paths:
            return create_literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def snapshot(self) -> Snapshot | None:
        """Return the latest committed snapshot, if any."""
        return Snapshot.current(self._versions)

    def count_publications(self) -> int:
        """Return the number of commits, which is also the latest commit ID."""
        return len(self._versions.published())

    def read_as_of(self, commit_id: int, schema: StructType | None = None) -> DataFrame:
        """Read the table as of the given commit (time travel)."""
        return self._snapshot_of(commit_id).read(self._versions, schema)

    def read_changes(self, schema: StructType, since: int = 0) -> DataFrame:
        """Read the partitions added, replaced or restored by each commit after ``since``, tagged with ``publication``.

        Partitions that a commit left unchanged are not read for it, and dropped partitions produce no rows.
        """
        return read_changes(self._versions, self.partition_by, schema, since)

    def restore(self, commit_id: int) -> None:
        """Roll back to the given commit. No data is copied, and later snapshots remain readable."""
        self._show(self._snapshot_of(commit_id).publish_again(self._versions))

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, creating it if needed.

        Even if the write fails, readers see either the complete old or new table. No files are moved or deleted.
        """
        self._show(Snapshot.publish(self._versions, df, self.partition_by, kept={}))

    def update(
        self, build_updates: Callable[[], DataFrame], label: str | None = None
    ) -> None:
        """Atomically overwrite the partitions in the result of ``build_updates``, keeping all others.

        The write is skipped if the latest commit has the same ``label``, so an interrupted update is safe to retry.
        """
        snapshot = self.snapshot()
        if not snapshot and self._plain_paths():
            raise InputError(
                f"{self.path} was written in place. Publish it whole with replace before updating it."
            )
        if not snapshot or label is None or snapshot.label != label:
            existing_partitions = snapshot.partitions if snapshot else {}
            snapshot = Snapshot.publish(
                self._versions,
                build_updates(),
                self.partition_by,
                existing_partitions,
                label,
            )
        self._show(snapshot)

    def sync_catalog(self) -> None:
        """Register the latest snapshot in the catalog, in case its writer stopped before doing so."""
        if snapshot := self.snapshot():
            self._show(snapshot)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed."""
        self._require_plain("Rows cannot be added in place to the published table")
        partitioned_writer(df, self.partition_by).parquet(self.path, "append")
        self._register(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, creating the table if needed.

        Concurrent writers are allowed. Spark writes to a staging directory and then renames each partition into place,
        so on a file system with atomic renames readers never see a partially written partition.
        """
        self._require_plain(
            "Partitions cannot be replaced in place in the published table"
        )
        writer = partitioned_writer(df, self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, "overwrite")
        self._register(df)

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)

    def _snapshot_of(self, commit_id: int) -> Snapshot:
        versions = self._versions.published()
        if not 1 <= commit_id <= len(versions):
            raise InputError(
                f"{self.path} has no publication {commit_id}; there are {len(versions)}."
            )
        return Snapshot.of(self._versions, versions[commit_id - 1])

    def _plain_paths(self) -> list[str]:
        """The files and partitions that were written in place."""
        names = folders.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if not name.startswith(("_", ".", f"{VERSION_COLUMN}="))
        ]

    def _require_plain(self, error_message: str) -> None:
        if self._versions.is_started():
            raise InputError(f"{error_message} {self.path}.")

    def _show(self, snapshot: Snapshot) -> None:
        if self.catalog_name:
            snapshot.register(self._versions, self.catalog_name, self.partition_by)

    def _register(self, written_df: DataFrame) -> None:
        """Register an unversioned table and its newly written partitions in the catalog."""
        if not self.catalog_name:
            return
        keys = self.partition_by
        sql_args = {"name": self.catalog_name}
        is_new = not self.spark.catalog.tableExists(self.catalog_name)
        partition_clause = f"PARTITIONED BY ({', '.join(keys)})" if keys else ""
        columns = written_df.schema.toNullable().toDDL()
        # Qualify the path: the catalog would resolve a relative one against its own directory, not the write location.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet {partition_clause} LOCATION :path",
            args={**sql_args, "path": folders.qualify_path(self.spark, self.path)},
        )
        if keys and is_new and folders.path_exists(self.spark, self.path):
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args=sql_args
            )
        if keys:
            partitions = (
                written_df.select(*(col(key).cast("string") for key in keys))
                .distinct()
                .collect()
            )
            if specs := " ".join(
                partition_spec(partition.asDict()) for partition in partitions
            ):
                self.spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {specs}",
                    args=sql_args,
                )
        self.spark.catalog.refreshTable(self.catalog_name)


@dataclass(frozen=True)
class Warehouse:
    """An output directory. Jobs write only to named subdirectories; tables are registered in ``database`` if set."""

    spark: SparkSession
    root: str
    database: str | None = None

    def __post_init__(self) -> None:
        if self.database and not self.spark.catalog.databaseExists(self.database):
            raise InputError(f"The catalog has no database called {self.database}.")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the subdirectory ``name``."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the table ``name``, whether or not it exists yet."""
        return Table(
            self.spark,
            self.path(name),
            tuple(partition_by),
            self.database and f"{self.database}.{name}",
        )

    def export_csv(
        self,
        df: DataFrame,
        name: str,
        split_by: str | None = None,
        replace: bool = False,
    ) -> str:
        """Write ``df`` as CSV files with a header to ``exports/<name>`` and return that path.

        Fails if the export already exists, unless ``replace`` is set. With ``split_by``, the output is partitioned by
        that column, and only the partitions present in ``df`` are overwritten.
        """
        folder = self.path(f"exports/{name}")
        writer = partitioned_writer(df, [split_by] if split_by else []).options(
            **CSV_DIALECT
        )
        writer.option("partitionOverwriteMode", "dynamic").csv(
            folder, mode="overwrite" if replace else "error"
        )
        return folder

    def read_csv(self, folder: str, schema: StructType) -> DataFrame:
        """Read a CSV export using the schema it was written with. Empty strings are read as null."""
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        return reader.csv(folder, multiLine=True, mode="FAILFAST").select(*schema.names)
