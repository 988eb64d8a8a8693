"""Store a model's settings as JSON alongside its tables, on any file system that Spark can write to."""

import json

from pyspark.sql import SparkSession

from cohortvalue.errors import InputError
from cohortvalue.operators.features import FeatureEncoder
from cohortvalue.sources import folders
from cohortvalue.sources.versions import VersionedFolder


def save_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Save settings under ``path``. Call this last: their presence marks the directory as complete."""
    with _versions(spark, path).publishing() as version_path:
        folders.write_text(spark, f"{version_path}/settings.json", json.dumps(settings))


def has_settings(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_settings`` has completed for ``path``."""
    return _versions(spark, path).current_folder() is not None


def load_settings(spark: SparkSession, path: str) -> dict:
    """Load the settings written by ``save_settings``."""
    if not (version_path := _versions(spark, path).current_folder()):
        raise InputError(f"There is no completely saved model in {path}.")
    return json.loads(folders.first_line(spark, f"{version_path}/settings.json"))


def save_encoder(spark: SparkSession, path: str, encoder: FeatureEncoder) -> None:
    """Save an encoder under ``path``, with its vocabulary as Parquet and its rules as JSON settings."""
    encoder.vocabulary.table.write.parquet(f"{path}/vocabulary")
    save_settings(spark, path, encoder.rules())


def load_encoder(spark: SparkSession, path: str) -> FeatureEncoder:
    """Load an encoder written by ``save_encoder``."""
    return FeatureEncoder.restore(
        load_settings(spark, path), spark.read.parquet(f"{path}/vocabulary")
    )


def _versions(spark: SparkSession, path: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{path}/settings")
