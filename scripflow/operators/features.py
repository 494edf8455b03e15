"""Feature tables and the cross-sectional statistics that compare each company with its peers.

A feature table has one row per `cohort` and `symbol`, and a `features` map from name to value. A
cohort is a set of companies that are compared with one another: all companies in one snapshot, or
all those known on one date. Within a cohort, every map has the same keys in the same order. A NULL
is a missing value; an absent key means the feature is unavailable for the whole cohort.

Statistics are aggregated to a few values per cohort and feature, so the table is not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.expressions import nested_literal
from scripflow.functions.numbers import clip, finite, safe_divide
from scripflow.operators.facts import numeric_facts
from scripflow.operators.ranking import exact_quantiles
from scripflow.session import materialize, get_cpu_partition_count

MAX_MISSING_SHARE = 0.5
DEFAULT_COHORT = 0


def with_single_cohort(df: DataFrame) -> DataFrame:
    """Assign every row to the default cohort."""
    return df.withColumn("cohort", F.lit(DEFAULT_COHORT))


def feature_value(name: str) -> Column:
    """Return a feature's value, or NULL if the value is missing or the feature is absent."""
    return F.col("features")[name]


def has_feature(name: str) -> Column:
    """Return whether the feature is present in the cohort."""
    return F.map_contains_key("features", name)


def lookup_cohort_statistics(stats_df: DataFrame) -> Column:
    """Convert (cohort, feature, statistics...) rows to each company's feature-to-statistics map.

    Cohorts are snapshots or dates and the set of features is bounded, so the input is small. It is
    collected eagerly, once, and embedded in the query plan as a literal.
    """
    stat_values_df = stats_df.drop("cohort", "feature")
    stats_by_cohort = defaultdict(dict)
    packed_df = stats_df.select(
        F.col("cohort").cast("string"), "feature", F.struct(stat_values_df.columns)
    )
    for cohort, name, stats in sorted(packed_df.collect()):
        stats_by_cohort[cohort][name] = stats.asDict()
    return _lookup_by_cohort(stats_by_cohort, stat_values_df.schema.simpleString())


def build_feature_table(
    companies_df: DataFrame,
    values_df: DataFrame,
    max_missing_share: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Aggregate (cohort, symbol, feature, value) rows into maps, dropping overly sparse features.

    `companies_df` must list each cohort's symbols once, including those with no values. The feature
    names must come from a bounded set.
    """
    entries_sql = (
        "collect_list(struct(feature, value)) FILTER (WHERE feature IS NOT NULL)"
    )
    features_df = materialize(
        values_df.unionByName(companies_df, allowMissingColumns=True)
        .repartition(
            get_cpu_partition_count(values_df.sparkSession), "cohort", "symbol"
        )
        .groupBy("cohort", "symbol")
        .agg(F.expr(f"map_from_entries({entries_sql}) AS features"))
    )
    # Add a NULL feature name for every company, so the count for NULL is the cohort size.
    names_sql = "explode(map_keys(features) || array(NULL)) AS feature"
    grouped = features_df.selectExpr("string(cohort) AS cohort", names_sql).groupBy(
        "cohort", "feature"
    )
    counts = {
        (cohort, name): count for cohort, name, count in grouped.count().collect()
    }
    retained_features = defaultdict(dict)
    for cohort, name in sorted(key for key in counts if key[1] is not None):
        if (
            counts[cohort, None] - counts[cohort, name]
            <= counts[cohort, None] * max_missing_share
        ):
            retained_features[cohort][name] = True
    return _transform_features(
        features_df,
        _lookup_by_cohort(retained_features, "boolean"),
        lambda value, _: value,
    )


def build_headline_features(facts: DataFrame) -> DataFrame:
    """Build a feature table from the undated numeric facts reported by at least half the companies.

    The set of keys is unbounded, so rare keys are filtered out before aggregating by company.
    """
    companies_df = facts.select("symbol").distinct()
    undated_df = facts.filter(
        ~F.col("fact_key").contains("(") & finite("num_value").isNotNull()
    )
    min_count = companies_df.agg(F.count("*")).scalar() * (1 - MAX_MISSING_SHARE)
    # Safe to broadcast: the key count is at most twice the average number of facts per company.
    common_keys_df = F.broadcast(
        undated_df.groupBy("fact_key").count().filter(F.col("count") >= min_count)
    )
    numeric_df = numeric_facts(undated_df.join(common_keys_df, "fact_key", "left_semi"))
    values_df = numeric_df.withColumnRenamed("fact_key", "feature")
    return materialize(
        build_feature_table(
            with_single_cohort(companies_df), with_single_cohort(values_df)
        )
    )


def to_long_format(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode a feature table to one (feature, value) row per company and feature."""
    exploded = F.explode("features").alias("feature", "value")
    return df.select("cohort", "symbol", *extra_cols, exploded)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature names of a single-cohort feature table."""
    row = df.select(F.map_keys("features")).first()
    return row[0] if row else []


def to_wide_format(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per company with one column per named feature."""
    return df.select("symbol", *(feature_value(name).alias(name) for name in names))


def feature_quantiles(df: DataFrame, low: float = 0.01, high: float = 0.99) -> Column:
    """Compute each feature's exact `low` and `high` quantiles and its `median`.

    Clipping at symmetric quantiles does not change the median, so one pass serves both
    `winsorize` and a subsequent `median_impute`.
    """
    quantiles = {"low": low, "median": 0.5, "high": high}
    quantiles_df = exact_quantiles(to_long_format(df), ["cohort", "feature"], quantiles)
    return lookup_cohort_statistics(quantiles_df)


def cohort_quantile(df: DataFrame, value: Column, quantile: float) -> Column:
    """Compute the exact quantile of `value` over the rows of `df` in each company's cohort."""
    values_df = df.select(
        "cohort", F.lit("value").alias("feature"), value.alias("value")
    )
    quantiles_df = exact_quantiles(
        values_df, ["cohort", "feature"], {"quantile": quantile}
    )
    return lookup_cohort_statistics(quantiles_df)["value"]["quantile"]


def winsorize(df: DataFrame, quantiles: Column) -> DataFrame:
    """Clip each feature to its quantile bounds unless they are equal. Drop all-NULL features."""

    def clip_to_bounds(value: Column, bounds: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        return F.when(low < high, clip(value, low, high)).otherwise(value)

    return _transform_features(df, quantiles, clip_to_bounds)


def median_impute(df: DataFrame, quantiles: Column) -> DataFrame:
    """Impute missing values with the feature's median."""
    return _transform_features(
        df, quantiles, lambda value, stats: F.coalesce(value, stats["median"])
    )


def mean_impute(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Impute missing values with the feature's mean in `reference_df`."""
    return _transform_features(
        df,
        _feature_moments(reference_df),
        lambda value, stats: F.coalesce(value, stats["mean"]),
    )


def standardize(df: DataFrame, sample: bool = False) -> DataFrame:
    """Convert values to z-scores, using the population or the `sample` standard deviation.

    Missing values and all values of a constant feature become 0.
    """

    def z_score(value: Column, stats: Column) -> Column:
        return F.coalesce(
            safe_divide(value - stats["mean"], stats["deviation"]), F.lit(0.0)
        )

    return _transform_features(df, _feature_moments(df, sample), z_score)


def select_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep only the named features, ignoring any that are absent from the cohort."""
    return df.withColumn(
        "features", F.map_filter("features", lambda key, _: key.isin(*names))
    )


def drop_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named features."""
    return df.withColumn(
        "features", F.map_filter("features", lambda key, _: ~key.isin(*names))
    )


def add_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the given columns to the `features` map, overwriting features with the same names."""
    new_features = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
    return drop_features(df, columns).withColumn(
        "features", F.map_concat("features", new_features)
    )


def _feature_moments(df: DataFrame, sample: bool = False) -> Column:
    stddev = F.stddev_samp("value") if sample else F.stddev_pop("value")
    # Floating-point error can push an average outside [min, max]. A constant feature's mean must be
    # exact, or its z-scores would be one rounding error divided by another.
    mean = clip(F.avg("value"), F.min("value"), F.max("value"))
    grouped = to_long_format(df).groupBy("cohort", "feature")
    return lookup_cohort_statistics(
        grouped.agg(mean.alias("mean"), stddev.alias("deviation"))
    )


def _lookup_by_cohort(
    values_by_cohort: Mapping[str, Mapping[str, object]], value_type: str
) -> Column:
    lookup = nested_literal(values_by_cohort, f"map<string, map<string, {value_type}>>")
    return lookup[F.col("cohort").cast("string")]


def _transform_features(
    df: DataFrame, statistics: Column, transform: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply `transform` to each value and its statistics. `statistics` sets the keys and order."""
    zipped = F.map_zip_with(
        statistics,
        "features",
        lambda _, stats, value: F.struct(value.alias("value"), stats.alias("found")),
    )
    matched = F.map_filter(zipped, lambda _, pair: pair["found"].isNotNull())
    transformed = F.transform_values(
        matched, lambda _, pair: transform(pair["value"], pair["found"])
    )
    return df.withColumn("features", F.coalesce(transformed, F.create_map()))
