"""Encode signups as feature vectors: impute, scale and one-hot encode using rules fitted on training data.

The statistics are exact and computed by Spark. Numeric statistics and low-cardinality vocabularies are inlined as
column expressions; larger vocabularies are joined from a lookup table of any size. Rows use a compact encoding, with
one index per categorical feature, until a model needs the sparse vector.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    nullifzero,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from cohortvalue.columns import COUNTRY_GROUP, SPEND
from cohortvalue.functions.frames import (
    array_literal,
    create_literal_table,
    alias_columns,
    with_nominal_metadata,
    explode_variants,
    require_columns,
)
from cohortvalue.functions.numeric import nan_to_null
from cohortvalue.operators.distributions import Distribution
from cohortvalue.operators.joins import Lookup, estimate_row_bytes
from cohortvalue.operators.ordering import with_running_totals
from cohortvalue.runtime import checkpoint, run_concurrently, get_partition_count

logger = logging.getLogger(__name__)

MAX_LISTED_CATEGORIES = 32
MAX_SORTED_BYTES = 16 * 2**20

# Digits beyond this precision depend on summation order and would change which rows a tree samples.
SCALING_DIGITS = 11

_VOCABULARY_SCHEMA = "feature string, category string, position int, is_fill boolean"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns. Null categories are imputed with ``missing_category`` if set, otherwise the mode."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    scaled: bool = True
    missing_category: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns."""
        return (*self.numeric, *self.categorical)

    def available_in(self, df: DataFrame) -> "FeatureSpec":
        """Return a spec without the features missing from ``df``, logging a warning if there are any."""
        missing_columns = [name for name in self.columns if name not in df.columns]
        if missing_columns:
            logger.warning(
                "Leaving out features that the input lacks: %s",
                ", ".join(missing_columns),
            )
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name not in missing_columns),
            categorical=tuple(
                name for name in self.categorical if name not in missing_columns
            ),
        )


_ACQUISITION_FEATURES = (
    "channel_group",
    "marketing_network_id",
    "target_market",
    COUNTRY_GROUP,
    "signup_client_platform",
)
_ADVERTISING_FEATURES = (SPEND, "impressions", "clicks")
_USAGE_FEATURES = (
    "started_content",
    "n_content_starts",
    "finished_content",
    "n_content_finishes",
)

TRIAL_FEATURES = FeatureSpec(
    numeric=(
        *_ADVERTISING_FEATURES,
        *_USAGE_FEATURES,
        "is_trial_subscription",
        "is_trial_autorenewal_on_d0",
    ),
    categorical=(*_ACQUISITION_FEATURES, "plan_tier"),
)
FLAT_TRIAL_FEATURES = FeatureSpec(
    numeric=("is_trial_autorenewal_on_d0", "started_content", "n_content_starts"),
    categorical=_ACQUISITION_FEATURES,
)
LAG_FEATURES = FeatureSpec(
    numeric=(*_ADVERTISING_FEATURES, *_USAGE_FEATURES, "space_user"),
    categorical=_ACQUISITION_FEATURES,
    scaled=False,
    missing_category="missing",
)
EXPERIMENT_FEATURES = FeatureSpec(
    numeric=(*_ADVERTISING_FEATURES, *_USAGE_FEATURES, "is_trial_autorenewal_on_d0"),
    categorical=(*_ACQUISITION_FEATURES, "plan_tier"),
    missing_category="missing",
)


def numeric_value(name: str) -> Column:
    """Cast a numeric feature to double, replacing NaN with null."""
    return nan_to_null(col(name).cast("double"))


def compute_numeric_stats(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each ``feature``'s missing count, median fill value, and post-imputation mean and population stddev."""
    summary_df = Distribution.of(
        train_df, {name: numeric_value(name) for name in features}
    ).describe()
    return compute_imputed_stats(summary_df.withColumnRenamed("measure", "feature"))


def compute_imputed_stats(summary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the ``compute_numeric_stats`` output from the count, moments, range and median of non-null values.

    An all-null feature is imputed with 0, and a constant feature gets a ``scale`` of 1.
    """
    n = col("n_values")
    n_missing = col("n_missing")
    mean = col("mean")
    median = col("median")
    has_variance = col("min") < col("max")
    sum_of_squares = (n - 1) * col("std") ** 2 + n / (n + n_missing) * n_missing * (
        mean - median
    ) ** 2
    return summary_df.fillna(0.0).select(
        *by,
        "feature",
        n_missing,
        median.alias("fill_value"),
        when(has_variance, (n * mean + n_missing * median) / (n + n_missing))
        .otherwise(median)
        .alias("mean"),
        when(has_variance, sqrt(sum_of_squares / (n + n_missing)))
        .otherwise(1.0)
        .alias("scale"),
    )


def build_category_vocabulary(
    train_df: DataFrame, features: Sequence[str], missing_category: str | None = None
) -> DataFrame:
    """Count each ``feature``'s categories and index them in sorted order; ``is_fill`` marks the mode."""
    variants = explode_variants(
        {"feature": name, "category": _impute_category(name, missing_category)}
        for name in features
    )
    counts_df = (
        train_df.select(variants)
        .dropna()
        .groupBy("feature", "category")
        .agg(count("*").alias("n_rows"))
    )
    return index_categories(counts_df)


def index_categories(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the ``build_category_vocabulary`` output from ``n_rows`` per ``feature`` and ``category``.

    A vocabulary whose measured size is large is range-partitioned so that it is indexed across multiple tasks.
    """
    keys = [*by, "feature"]
    counts_lookup = Lookup.of(counts_df, MAX_SORTED_BYTES)
    mode = F.min(struct(-col("n_rows"), "category"))
    if counts_lookup.is_small:
        feature_window = Window.partitionBy(*keys)
        position = row_number().over(feature_window.orderBy("category")) - 1
        indexed_df = counts_lookup.table.coalesce(1).withColumns(
            {"places_before": position, "mode": mode.over(feature_window)}
        )
    else:
        partitioned_df = counts_lookup.table.repartitionByRange(
            get_partition_count(counts_df.sparkSession), *keys, "category"
        )
        partitioned_df = checkpoint(
            partitioned_df.withColumns(
                {"range": spark_partition_id(), "places": lit(1)}
            )
        )
        mode_lookup = Lookup.of(partitioned_df.groupBy(*keys).agg(mode.alias("mode")))
        indexed_df = mode_lookup.attach(
            with_running_totals(
                partitioned_df, keys, col("range"), ["category"], ["places"]
            ),
            keys,
        )
    position = col("places_before").cast("int")
    is_fill = col("category") == col("mode.category")
    return indexed_df.select(
        *keys,
        "category",
        position.alias("position"),
        "n_rows",
        is_fill.alias("is_fill"),
    )


def summarize_categories(vocabulary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``mode``, ``n_categories`` and estimated size in ``n_bytes`` of each ``feature`` in a vocabulary."""
    agg_exprs = {"mode": max_by("category", "is_fill"), "n_categories": count("*")}
    return vocabulary_df.groupBy(*by, "feature").agg(
        *alias_columns(agg_exprs),
        F.sum(estimate_row_bytes(vocabulary_df)).alias("n_bytes"),
    )


@dataclass(frozen=True)
class NumericRule:
    """Imputation and standardization parameters for a numeric feature."""

    name: str
    fill: float
    mean: float = 0.0
    scale: float = 1.0

    def value(self) -> Column:
        """Return the imputed, centered and scaled value."""
        return (
            coalesce(numeric_value(self.name), lit(self.fill)) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class CategoryRule:
    """A categorical feature's fill value and its cardinality in the training data."""

    name: str
    fill: str | None
    n_categories: int


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted encoding rules. Vectors hold the numeric features first, then the one-hot encoded categorical features."""

    numeric: Sequence[NumericRule]
    categorical: Sequence[CategoryRule]
    vocabulary: Lookup

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec) -> "FeatureEncoder":
        """Fit the encoding rules for ``spec`` on the training data."""
        require_columns(train_df, spec.columns, "the model's features")
        numeric_stats, (category_stats, vocabulary) = run_concurrently(
            train_df.sparkSession,
            lambda: (
                compute_numeric_stats(train_df, spec.numeric).collect()
                if spec.numeric
                else []
            ),
            lambda: _fit_categories(train_df, spec),
        )
        return cls.of(spec, [*numeric_stats, *category_stats], vocabulary)

    @classmethod
    def of(
        cls, spec: FeatureSpec, summaries: Iterable[Row], vocabulary: Lookup
    ) -> "FeatureEncoder":
        """Build an encoder from precomputed rows in the ``compute_numeric_stats`` and ``summarize_categories`` schemas."""
        stats_by_feature = {row.feature: row for row in summaries}
        numeric_rules = []
        category_rules = []
        for row in map(stats_by_feature.get, spec.numeric):
            scaling = (
                float(f"{value:.{SCALING_DIGITS}g}")
                for value in (row.mean, row.scale)
                if spec.scaled
            )
            numeric_rules.append(NumericRule(row.feature, row.fill_value, *scaling))
        for name in spec.categorical:
            mode, n_categories = (
                (stats_by_feature[name].mode, stats_by_feature[name].n_categories)
                if name in stats_by_feature
                else (None, 0)
            )
            category_rules.append(
                CategoryRule(name, spec.missing_category or mode, n_categories)
            )
        return cls(numeric_rules, category_rules, vocabulary)

    @classmethod
    def restore(cls, rules: dict, vocabulary_df: DataFrame) -> "FeatureEncoder":
        """Restore an encoder from its serialized ``rules`` and vocabulary table."""
        numeric_rules = [NumericRule(**rule) for rule in rules["numeric"]]
        return cls(
            numeric_rules,
            [CategoryRule(**rule) for rule in rules["categorical"]],
            Lookup.of(vocabulary_df),
        )

    def rules(self) -> dict:
        """Serialize the encoding rules to a dict, excluding the vocabulary."""
        return {
            "numeric": list(map(asdict, self.numeric)),
            "categorical": list(map(asdict, self.categorical)),
        }

    @property
    def numeric_columns(self) -> list[str]:
        """Names of the encoded numeric columns."""
        return [rule.name for rule in self.numeric]

    @property
    def position_columns(self) -> list[str]:
        """Names of the category index columns."""
        return [f"{rule.name}_pos" for rule in self.categorical]

    def compact(self, df: DataFrame, *passthrough: Column | str) -> DataFrame:
        """Select the ``passthrough`` columns, encoded numeric values and category indices (null if unseen)."""
        return self._with_encoding(df).select(*passthrough, "_encoded.*")

    def assemble(
        self,
        encoded_df: DataFrame,
        output_col: str = "features",
        within: str | None = None,
    ) -> DataFrame:
        """Add a sparse MLlib vector built from a compact encoding, optionally nested in the struct ``within``."""
        numeric_exprs = {
            f"_number_{column}": _get_field(column, within)
            for column in self.numeric_columns
        }
        # Unseen categories map to one extra index, which the one-hot encoder drops.
        codes = {
            f"_code_{column}": (
                coalesce(_get_field(column, within), lit(rule.n_categories)),
                rule.n_categories + 1,
            )
            for column, rule in self._indicated()
        }
        one_hot_cols = [f"{code}_indicators" for code in codes]
        inputs_df = encoded_df.select(
            "*",
            *alias_columns(numeric_exprs),
            *(
                with_nominal_metadata(code, alias, n)
                for alias, (code, n) in codes.items()
            ),
        )
        if codes:
            inputs_df = (
                OneHotEncoder(inputCols=list(codes), outputCols=one_hot_cols)
                .fit(inputs_df)
                .transform(inputs_df)
            )
        assembled_df = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol=output_col
        ).transform(inputs_df)
        return assembled_df.drop(*numeric_exprs, *codes, *one_hot_cols).withMetadata(
            output_col, {}
        )

    def with_vector(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the sparse feature vector, leaving the input columns unchanged."""
        return self.assemble(
            self._with_encoding(df), output_col, within="_encoded"
        ).drop("_encoded")

    def unwrapped(
        self,
        within: Sequence[str | None] = (None,),
        combine_fn: Callable[..., Column] = coalesce,
    ) -> Column:
        """Return the ``assemble`` vector as a plain struct, avoiding MLlib object overhead in batch processing.

        The result may contain explicit zeros and duplicate entries. If ``within`` names several encoded structs,
        ``combine_fn`` merges their values into one.
        """
        values = [
            combine_fn(*(_get_field(column, struct_col) for struct_col in within))
            for column in self.numeric_columns
        ]
        indices = list(map(lit, range(len(values))))
        size = len(values)
        for column, rule in self._indicated():
            positions = [_get_field(column, struct_col) for struct_col in within]
            for category_index in (
                coalesce(position, lit(0)) for position in positions
            ):
                indices.append(category_index + size)
                values.append(
                    combine_fn(
                        *(
                            position.eqNullSafe(category_index).cast("double")
                            for position in positions
                        )
                    )
                )
            size += rule.n_categories
        return struct(
            *alias_columns(
                {
                    "type": 0,
                    "size": size,
                    "indices": F.array(*indices),
                    "values": F.array(*values),
                }
            )
        )

    def with_unwrapped(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the ``unwrapped`` vector, leaving the input columns unchanged."""
        return (
            self._with_encoding(df)
            .withColumn(output_col, self.unwrapped(["_encoded"]))
            .drop("_encoded")
        )

    def array(self, within: str | None = None) -> Column:
        """Expand a compact encoding into a dense array, for arithmetic between rows."""
        one_hot_arrays = (
            _one_hot_encode(_get_field(column, within), rule.n_categories)
            for column, rule in self._indicated()
        )
        return concat(
            F.array(*(_get_field(column, within) for column in self.numeric_columns)),
            *one_hot_arrays,
        )

    def matrix(self, df: DataFrame, *passthrough: Column | str) -> DataFrame:
        """Return the ``compact`` encoding with its dense ``array`` in a ``features`` column."""
        return self.compact(df, *passthrough).withColumn("features", self.array())

    def _indicated(self) -> list[tuple[str, CategoryRule]]:
        return [
            (column, rule)
            for column, rule in zip(self.position_columns, self.categorical)
            if rule.n_categories
        ]

    @cached_property
    def _short_lists(self) -> dict[str, Column]:
        """Ordered category arrays for low-cardinality features. Searching an array literal is cheaper than a join."""
        categories_by_feature = {
            rule.name: []
            for rule in self.categorical
            if rule.n_categories <= MAX_LISTED_CATEGORIES
        }
        if categories_by_feature:
            vocabulary_df = self.vocabulary.table.filter(
                col("feature").isin(*categories_by_feature)
            )
            for _, feature, category in sorted(
                vocabulary_df.select("position", "feature", "category").collect()
            ):
                categories_by_feature[feature].append(category)
        return {
            name: array_literal(categories, "string")
            for name, categories in categories_by_feature.items()
        }

    def _with_encoding(self, df: DataFrame) -> DataFrame:
        """Add the compact encoding as the ``_encoded`` struct. Vocabulary joins share a key to reuse one broadcast."""
        join_key = concat("feature", lit("="), "category").alias("_entry")
        joined_cols = []
        encoded_exprs = {rule.name: rule.value() for rule in self.numeric}
        for rule, column in zip(self.categorical, self.position_columns):
            category = _impute_category(rule.name, rule.fill)
            if rule.name in self._short_lists:
                encoded_exprs[column] = (
                    nullifzero(
                        array_position(self._short_lists[rule.name], category)
                    ).cast("int")
                    - 1
                )
            else:
                joined_cols.append(f"_{column}")
                lookup_df = self.vocabulary.table.select(
                    join_key, col("position").alias(joined_cols[-1])
                )
                df = df.withColumn("_entry", concat(lit(f"{rule.name}="), category))
                df, encoded_exprs[column] = self.vocabulary.narrowed(lookup_df).attach(
                    df, ["_entry"]
                ), col(joined_cols[-1])
        return df.withColumn("_encoded", struct(*alias_columns(encoded_exprs))).drop(
            "_entry", *joined_cols
        )


def _fit_categories(train_df: DataFrame, spec: FeatureSpec) -> tuple[list[Row], Lookup]:
    if not spec.categorical:
        return [], Lookup(
            create_literal_table(train_df.sparkSession, [], _VOCABULARY_SCHEMA),
            is_small=True,
        )
    vocabulary = Lookup.of(
        build_category_vocabulary(train_df, spec.categorical, spec.missing_category)
    )
    vocabulary_df = (
        vocabulary.table.coalesce(1) if vocabulary.is_small else vocabulary.table
    )
    return summarize_categories(vocabulary_df).collect(), vocabulary


def _get_field(name: str, within: str | None) -> Column:
    return col(within)[name] if within else col(name)


def _one_hot_encode(position: Column, size: int) -> Column:
    return transform(
        sequence(lit(0), lit(size - 1)),
        lambda index: position.eqNullSafe(index).cast("double"),
    )


def _impute_category(name: str, fill_value: str | None) -> Column:
    return coalesce(col(name).cast("string"), lit(fill_value))
