"""Table snapshots for atomic full or partition-level overwrites, both in storage and in the catalog.

Each commit creates a version (see ``versions``) containing the partitions it wrote and a snapshot that maps every table
partition to the version storing it. Readers resolve a single commit marker, so they see a consistent snapshot. Earlier
snapshots remain readable, so they can be compared or restored without copying data.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cohortvalue.functions.frames import (
    create_literal_table,
    partitioned_writer,
    sql_text,
)
from cohortvalue.operators.joins import Lookup
from cohortvalue.sources import folders
from cohortvalue.sources.versions import VERSION_COLUMN, VersionedFolder, parse_version

SNAPSHOT_FILE = "_snapshot.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """Table metadata at one version: the DDL schema (``columns``) and a map from partition path to storing version.

    An unpartitioned table has a single partition with an empty name. ``label`` is an idempotency key that lets the
    writer check, after a restart, whether the change was committed.
    """

    version: str
    columns: str
    partitions: Mapping[str, str]
    label: str | None = None

    @classmethod
    def current(cls, table: VersionedFolder) -> "Snapshot | None":
        """Load the latest committed snapshot, or return None if there is none."""
        folder = table.current_folder()
        return folder and cls.of(table, parse_version(folder))

    @classmethod
    def of(cls, table: VersionedFolder, version: str) -> "Snapshot":
        """Load the snapshot for ``version``."""
        return cls(
            **json.loads(
                folders.first_line(
                    table.spark, f"{table.folder_of(version)}/{SNAPSHOT_FILE}"
                )
            )
        )

    @classmethod
    def publish(
        cls,
        table: VersionedFolder,
        df: DataFrame,
        partition_by: Sequence[str],
        kept: Mapping[str, str],
        label: str | None = None,
    ) -> "Snapshot":
        """Commit ``df`` as a new snapshot, retaining the earlier partitions in ``kept`` that it does not overwrite."""
        with table.publishing() as folder:
            partitioned_writer(df, partition_by).parquet(folder)
            paths, version = [""], parse_version(folder)
            for key in partition_by:
                entries = (
                    (path, entry)
                    for path in paths
                    for entry in folders.list_names(table.spark, folder + path)
                )
                paths = [
                    f"{path}/{entry}"
                    for path, entry in entries
                    if entry.startswith(f"{key}=")
                ]
            snapshot = cls(
                version,
                df.schema.toNullable().toDDL(),
                {**kept, **dict.fromkeys(paths, version)},
                label,
            )
            snapshot._save(table)
        return snapshot

    def publish_again(self, table: VersionedFolder) -> "Snapshot":
        """Restore this snapshot with a metadata-only commit."""
        with table.publishing() as folder:
            snapshot = replace(self, version=parse_version(folder))
            snapshot._save(table)
        return snapshot

    def read(
        self,
        table: VersionedFolder,
        schema: StructType | None = None,
        values: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read this snapshot, optionally pruning to ``values`` of the first partition column before listing files."""
        schema = schema or StructType.fromDDL(self.columns)
        selected = None if values is None else set(map(str, values))
        paths = [
            table.folder_of(version) + partition
            for partition, version in self.partitions.items()
            if selected is None or _parse_partition_values(partition)[0] in selected
        ]
        return _scan(table, paths, schema)

    def register(
        self, table: VersionedFolder, name: str, partition_by: Sequence[str]
    ) -> None:
        """Register this snapshot in the catalog as the view ``name``.

        A catalog updates partitions one at a time, but replaces a view atomically. All versions are therefore
        partitions of a backing table, which the view filters to this snapshot's partitions.
        """
        spark = table.spark
        keys = [VERSION_COLUMN, *partition_by]
        backing_table = f"{name}_files_{zlib.crc32(self.columns.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({self.columns}, {VERSION_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({', '.join(keys)}) LOCATION {sql_text(folders.qualify_path(spark, table.path))}"
        )
        partition_values = [
            (version, *_parse_partition_values(path))
            for path, version in self.partitions.items()
        ]
        if specs := " ".join(
            partition_spec(dict(zip(keys, values))) for values in partition_values
        ):
            spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {specs}")

        locations = (
            _place(version, partition) for partition, version in self.partitions.items()
        )
        columns = ", ".join(
            f"`{column}`" for column in StructType.fromDDL(self.columns).names
        )
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS SELECT {columns} FROM {backing_table} "
            f"WHERE {_row_location_sql(partition_by)} IN ({', '.join(map(sql_text, locations)) or 'NULL'})"
        )

    def _save(self, table: VersionedFolder) -> None:
        folders.write_text(
            table.spark,
            f"{table.folder_of(self.version)}/{SNAPSHOT_FILE}",
            json.dumps(asdict(self)),
        )


def read_changes(
    table: VersionedFolder,
    partition_by: Sequence[str],
    schema: StructType,
    since: int = 0,
) -> DataFrame:
    """Read, in one scan, the partitions each commit after ``since`` added or replaced, tagged with ``publication``."""
    manifests = (
        Snapshot.of(table, version).partitions
        for version in table.published()[max(since - 1, 0) :]
    )
    changes = [
        (commit_id, version, partition)
        for commit_id, (before, after) in enumerate(
            pairwise(manifests if since else chain([{}], manifests)), since + 1
        )
        for partition, version in after.items() - before.items()
    ]
    paths = sorted(
        {table.folder_of(version) + partition for _, version, partition in changes}
    )
    df = _scan(table, paths, StructType(list(schema)).add(VERSION_COLUMN, "string"))
    locations = [
        (_place(version, partition), commit_id)
        for commit_id, version, partition in changes
    ]
    commit_lookup = Lookup.of(
        create_literal_table(table.spark, locations, "_place string, publication int")
    )
    keyed_df = df.withColumn("_place", expr(_row_location_sql(partition_by)))
    return commit_lookup.attach(keyed_df, ["_place"], "inner").select(
        "publication", *schema.names
    )


def partition_spec(values: Mapping[str, str | None]) -> str:
    """Build a SQL ``PARTITION`` clause from partition column values."""
    return f"PARTITION ({', '.join(f'{key} = {sql_text(value)}' for key, value in values.items())})"


def _scan(
    table: VersionedFolder, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths:
        return create_literal_table(table.spark, [], schema)
    return (
        table.spark.read.schema(schema)
        .option("basePath", table.path)
        .parquet(*paths)
        .select(*schema.names)
    )


def _place(version: str, partition: str) -> str:
    return "/".join(
        value or "" for value in (version, *_parse_partition_values(partition))
    )


def _row_location_sql(partition_by: Sequence[str]) -> str:
    """Build the SQL expression for a row's location key (version and partition values), matching ``_place``."""
    key_exprs = ", ".join(
        f"coalesce(string({key}), '')" for key in (VERSION_COLUMN, *partition_by)
    )
    return f"concat_ws('/', {key_exprs})"


def _parse_partition_values(partition: str) -> list[str | None]:
    values = (
        unquote(segment.partition("=")[2]) for segment in partition.split("/")[1:]
    )
    return [None if value == NULL_PARTITION else value for value in values]
