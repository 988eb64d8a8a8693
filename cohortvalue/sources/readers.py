"""Readers for the input tables, from a directory of Parquet tables or from a catalog database."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortvalue.operators.cohorts import filter_segment
from cohortvalue.sources import schemas
from cohortvalue.sources.csv_files import CsvFiles, read_csv_archive, read_csv_folder
from cohortvalue.sources.folders import path_exists


def purchasable_products(price_list: DataFrame) -> DataFrame:
    """Return ``product_name`` and ``price`` for purchasable products. A product may be listed at several prices."""
    return price_list.filter("is_purchasable").select(
        col("sku").alias("product_name"), "price"
    )


@dataclass(frozen=True)
class Inputs:
    """Reader that conforms each input table to its declared schema.

    ``location`` is a directory containing ``<table>.parquet`` (a file, or a directory that may be partitioned by
    date), or the name of a database when ``in_catalog`` is set.
    """

    spark: SparkSession
    location: str
    in_catalog: bool = False

    def read(
        self, name: str, schema: schemas.Schema, keep_nan: bool = False
    ) -> DataFrame:
        """Read a table by name and conform it to ``schema``."""
        if self.in_catalog:
            return schemas.conform(
                self.spark.read.table(f"{self.location}.{name}"), schema, keep_nan
            )
        return schemas.conform(
            self.spark.read.parquet(f"{self.location}/{name}.parquet"), schema, keep_nan
        )

    def signups(self, segment: str | None = None) -> DataFrame:
        """Read one row per signup, with attribution, early usage, spend and cumulative proceeds.

        Passing ``segment`` here, instead of filtering later, enables predicate pushdown on day-0 proceeds.
        """
        schema = {**schemas.SIGNUPS, **schemas.SIGNUP_ALTERNATIVES}
        if segment is None:
            return self.read("signups", schema)
        # NaN satisfies "> 0" in Spark, so reapply the filter after converting NaN to null.
        prefiltered_df = filter_segment(
            self.read("signups", schema, keep_nan=True), segment
        )
        return filter_segment(schemas.conform(prefiltered_df, schema), segment)

    def products(self) -> DataFrame:
        """Read the list prices of purchasable products."""
        return purchasable_products(self.read("product_dim", schemas.PRODUCTS))

    def predictions(self) -> DataFrame:
        """Read the user-level forecasts stored by earlier scoring runs."""
        return self.read("stored_predictions", schemas.PREDICTIONS)

    def challenger(self, keep_nan: bool = False) -> DataFrame:
        """Read the candidate model's daily ad-group metrics."""
        return self.read("challenger_forecasts", schemas.CHALLENGER, keep_nan)

    def incumbent(self, keep_nan: bool = False) -> DataFrame:
        """Read the production forecast's daily ad-group metrics."""
        return self.read("incumbent_forecasts", schemas.INCUMBENT, keep_nan)

    def prediction_files(self, columns: Sequence[str]) -> CsvFiles:
        """Read exported CSVs from the ``prediction_files`` subdirectory, falling back to the archive of that name."""
        folder = f"{self.location}/prediction_files"
        if not self.in_catalog and path_exists(self.spark, folder):
            return read_csv_folder(self.spark, folder, columns)
        return read_csv_archive(
            self.read("prediction_files", schemas.FILE_ARCHIVE), columns
        )


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, conformed to ``schema``."""
    reader = spark.readStream.schema(schemas.ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return schemas.conform(reader.parquet(folder), schema)
