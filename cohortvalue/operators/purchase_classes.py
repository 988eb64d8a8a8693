"""Purchase classes of late payers at each horizon, with their frequencies and expected values."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    try_divide,
    when,
)

from cohortvalue.columns import actual
from cohortvalue.functions import labels
from cohortvalue.functions.dates import AgeWindow
from cohortvalue.functions.frames import alias_columns, explode_variants
from cohortvalue.operators.joins import Lookup


def class_sums(horizon: int) -> dict[str, Column]:
    """Return the additive aggregates used to compute class shares and values."""
    proceeds = col(actual(horizon))
    positive_proceeds = when(proceeds > 0, proceeds)
    named_product_proceeds = when(col("product_name").isNotNull(), positive_proceeds)
    return {
        "n_rows": count("*"),
        "n_paid": count(positive_proceeds),
        "paid_proceeds": F.sum(positive_proceeds),
        "n_named": count(named_product_proceeds),
        "named_proceeds": F.sum(named_product_proceeds),
    }


def compute_class_totals(
    training: DataFrame, horizon: int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate matured late payers into additive totals per ``horizon`` and ``class_name``."""
    class_name = labels.purchase_class(horizon).alias("class_name")
    return training.groupBy(*by, class_name).agg(
        explode_variants([{"horizon": horizon, **class_sums(horizon)}])
    )


def compute_rolling_class_totals(
    totals: DataFrame, horizon: int, inference_dates: Sequence[date], window: AgeWindow
) -> DataFrame:
    """Compute the same totals as ``compute_class_totals`` over the training window of each inference date.

    ``totals`` must contain ``class_sums`` grouped by ``report_date``, ``class_name`` and any additional columns.
    """
    sums = {name: F.sum(name) for name in class_sums(horizon)}
    daily_totals = (
        totals.groupBy("report_date", "class_name")
        .agg(*alias_columns(sums))
        .withColumn("horizon", lit(horizon))
    )
    return (
        window.assign(daily_totals, inference_dates)
        .groupBy("inference_date", "horizon", "class_name")
        .agg(*alias_columns(sums))
    )


def compute_class_values(
    totals: DataFrame, products: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Index each horizon's classes in name order and compute their ``share`` of rows and ``class_value``.

    A purchase is valued at the mean proceeds from that product's buyers, falling back to its lowest list price and then
    to the mean proceeds from all buyers.
    """
    if products is None:
        totals_with_prices = totals.withColumn("list_price", lit(None).cast("double"))
    else:
        prices = products.groupBy(col("product_name").alias("class_name")).agg(
            F.min("price").alias("list_price")
        )
        totals_with_prices = totals.join(prices, "class_name", "left")

    horizon_window = Window.partitionBy(*by, "horizon")
    product_mean = try_divide("named_proceeds", "n_named")
    overall_mean = try_divide(
        F.sum("paid_proceeds").over(horizon_window),
        F.sum("n_paid").over(horizon_window),
    )
    purchase_value = coalesce(product_mean, "list_price", overall_mean, lit(0.0))
    return totals_with_prices.select(
        *by,
        "horizon",
        "class_name",
        (row_number().over(horizon_window.orderBy("class_name")) - 1).alias(
            "class_index"
        ),
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(horizon_window)).alias("share"),
        when(col("class_name") == labels.NO_PURCHASE, 0.0)
        .otherwise(purchase_value)
        .alias("class_value"),
    )


def fit_classes(
    training: DataFrame, horizon: int, products: DataFrame | None = None
) -> Lookup:
    """Compute class values for one horizon from matured late payers and return them as a lookup table."""
    return Lookup.of(
        compute_class_values(compute_class_totals(training, horizon), products)
    )


def with_class_index(training: DataFrame, horizon: int, classes: Lookup) -> DataFrame:
    """Add ``class_name`` and ``class_index`` to each row."""
    class_indices = classes.narrowed(classes.table.select("class_name", "class_index"))
    return class_indices.attach(
        training.withColumn("class_name", labels.purchase_class(horizon)),
        ["class_name"],
    )


@dataclass(frozen=True)
class PurchaseClasses:
    """A fitted model's class names, training row counts and values for one horizon, ordered by class index."""

    horizon: int
    names: Sequence[str]
    sizes: Sequence[int]
    values: Sequence[float]

    @classmethod
    def of(cls, horizon: int, classes: Lookup) -> "PurchaseClasses":
        """Collect the result of ``fit_classes``. This is safe because each model leaf already stores a value per class."""
        rows = sorted(classes.table.collect(), key=lambda row: row.class_index)
        return cls(
            horizon,
            *(
                [row[name] for row in rows]
                for name in ("class_name", "n_rows", "class_value")
            ),
        )
