"""Input table schemas, and a helper that conforms any source to them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from cohortvalue.columns import ACTUALS, AD_DIMENSIONS, COUNTRY_GROUP, FORECASTS, SPEND
from cohortvalue.functions.numeric import nan_to_null

Schema = Mapping[str, str]

_AD_DIMENSIONS = dict.fromkeys(AD_DIMENSIONS, "string")

SIGNUPS: Schema = {
    "user_id": "string",
    "report_date": "date",
    **_AD_DIMENSIONS,
    "signup_country": "string",
    "us_state": "string",
    "signup_client_platform": "string",
    "plan_tier": "string",
    "product_name": "string",
    "is_trial_subscription": "int",
    "is_trial_autorenewal_on_d0": "int",
    "started_content": "int",
    "n_content_starts": "bigint",
    "finished_content": "int",
    "n_content_finishes": "bigint",
    "space_user": "int",
    **dict.fromkeys((SPEND, "impressions", "clicks", *ACTUALS), "double"),
    "first_purchase_date": "date",
}

# Some extracts provide these columns instead of eur_proceeds_d0 and first_purchase_date.
SIGNUP_ALTERNATIVES: Schema = {"proceeds_d0": "double", "days_to_purchase": "int"}

PRODUCTS: Schema = {"sku": "string", "price": "double", "is_purchasable": "boolean"}

PREDICTIONS: Schema = {
    "user_id": "string",
    "report_date": "date",
    **_AD_DIMENSIONS,
    COUNTRY_GROUP: "string",
    "product_name": "string",
    **dict.fromkeys((SPEND, *ACTUALS), "double"),
    "user_type": "string",
    **dict.fromkeys(FORECASTS, "double"),
    "inference_date": "date",
    "predicted_at": "timestamp_ntz",
}

CHALLENGER: Schema = {
    "report_date": "timestamp_ntz",
    **_AD_DIMENSIONS,
    "total_users": "bigint",
    "total_spend": "double",
    "eur_proceeds_d8": "double",
    "expected_proceeds_d8": "double",
}

INCUMBENT: Schema = {
    "report_date": "date",
    **_AD_DIMENSIONS,
    "signups": "bigint",
    SPEND: "double",
    "eur_b2c_proceeds_d8": "double",
    "eur_exp_proceeds_d8": "double",
}

FILE_ARCHIVE: Schema = {"file_name": "string", "file_text": "string"}


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform(df: DataFrame, schema: Schema, keep_nan: bool = False) -> DataFrame:
    """Lowercase column names, cast columns to their declared types and convert NaN to null.

    Invalid numbers become null, but an invalid date fails the job, since its row would otherwise be silently excluded
    from every date window. Undeclared and correctly typed columns are left unchanged to preserve predicate pushdown.
    For doubles, pushdown requires ``keep_nan``: the caller then filters first and converts NaN afterwards.
    """
    df = df.toDF(*(name.lower() for name in df.columns))
    columns_to_cast = [
        name for name, dtype in df.dtypes if dtype != schema.get(name, dtype)
    ]
    df = df.withColumns(
        {name: _cast_column(name, schema[name]) for name in columns_to_cast}
    )
    double_columns = [name for name in df.columns if schema.get(name) == "double"]
    return (
        df
        if keep_nan
        else df.withColumns({name: nan_to_null(name) for name in double_columns})
    )


def _cast_column(name: str, dtype: str) -> Column:
    raw = col(name)
    parsed = raw.try_cast(dtype)
    if dtype in ("date", "timestamp_ntz"):
        error_message = concat(
            lit(f"Cannot read {name} as a {dtype}: "), raw.cast("string")
        )
        return when(
            parsed.isNull() & raw.isNotNull(), raise_error(error_message)
        ).otherwise(parsed)
    return parsed
