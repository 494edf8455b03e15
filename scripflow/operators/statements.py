"""Extract canonical metrics and financial statement series from the fact table.

`company_keys` lists the columns that identify one company's facts: the symbol for a single
snapshot, or the snapshot and symbol for a snapshot history.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scripflow.functions.amounts import CRORE, parse_amount
from scripflow.functions.expressions import nested_literal
from scripflow.sources.rules import RuleBook

SYMBOL_KEY = ("symbol",)

# Maps the line item label in a fact key to the metric name of its series.
SERIES_LABELS = {
    "Sales+": "sales",
    "Operating Profit": "op_profit",
    "Net Profit+": "net_profit",
    "ROE %": "roe",
    "ROCE %": "roce",
    "OPM %": "op_margin",
}
CRORE_METRICS = ("sales", "op_profit", "net_profit")
ANNUAL_METRICS = ("sales", "op_profit", "net_profit", "roe", "roce")
QUARTERLY_METRICS = ("sales", "net_profit", "op_margin")
QUARTER_END_MONTHS = {"Mar": 3, "Jun": 6, "Sep": 9, "Dec": 12}

GROWTH_LAGS = (1, 3, 5)
ANNUAL_MEASURES = (*(f"cagr_{lag}" for lag in GROWTH_LAGS), "slope")
QUARTERLY_MEASURES = ("variation", "yoy")

# A slope below this fraction of a series' largest absolute value is rounding noise, treated as zero.
FLAT_SLOPE_TOLERANCE = 1e-13

# Results outside these limits are treated as data errors.
MIN_GROWTH_BASE = 1e-10
MAX_GROWTH_RATE = 1000
MAX_SLOPE = 1e10
MAX_VARIATION = 1000
MAX_YOY_PERCENT = 10_000


def resolve_metrics(
    facts: DataFrame, rule_book: RuleBook, company_keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Resolve the `value` and `source_key` of each available metric per company.

    Uses the first candidate key whose value parses as a number. Case-insensitive matches are tried
    only after all exact matches, and only the last case variant of a key is considered.
    """
    value = parse_amount(
        F.col("num_value"), F.col("text_value"), F.col("rule.multiplier")
    )
    per_rule = (
        rule_book.match(facts, "metric", ignore_case=True)
        .withColumn("fact", F.struct("ord", "fact_key", value.alias("value")))
        .groupBy(*company_keys, "rule.rule_id", F.col("rule.rule_name").alias("metric"))
        .agg(
            F.expr("max(fact) FILTER (WHERE fact_key = rule.fact_key) AS exact"),
            F.expr("max(fact) AS any_case"),
        )
    )
    return (
        per_rule.withColumn("fact", F.expr("IF(exact.value IS NULL, any_case, exact)"))
        .filter("fact.value IS NOT NULL")
        .groupBy(*company_keys, "metric")
        .agg(F.expr("min_by(fact, struct(exact.value IS NULL, rule_id)) AS fact"))
        .selectExpr(
            *company_keys, "metric", "fact.value", "fact.fact_key AS source_key"
        )
    )


def extract_statement_series(
    facts: DataFrame,
    company_keys: Sequence[str] = SYMBOL_KEY,
    march_in_both: bool = False,
) -> DataFrame:
    """Parse 'Label (Mon yyyy)' keys into annual and quarterly series.

    A page's annual table overwrites the March quarter under the same key, so a March value is
    treated as annual if the metric has an annual series. `march_in_both` also includes it in the
    quarterly series.
    """
    labels = "|".join(map(re.escape, SERIES_LABELS))
    months = "|".join(QUARTER_END_MONTHS)
    dated_facts = facts.filter(
        F.col("fact_key").rlike(rf"\A({labels}) \(({months}) (?!0000)\d{{4}}\)\z")
    )
    metric = nested_literal(SERIES_LABELS, "map<string, string>")[
        F.substring_index("fact_key", " (", 1)
    ]
    month = nested_literal(QUARTER_END_MONTHS, "map<string, int>")[
        F.substring("fact_key", -9, 3)
    ]
    period = F.make_date(
        F.substring("fact_key", -5, 4).try_cast("int"), month, F.lit(1)
    )
    multiplier = F.when(F.col("metric").isin(*CRORE_METRICS), CRORE).otherwise(1.0)
    observations = (
        dated_facts.withColumns({"metric": metric, "period": period})
        .withColumn(
            "value", parse_amount(F.col("num_value"), F.col("text_value"), multiplier)
        )
        .groupBy(*company_keys, "metric", "period")
        .agg(F.max("value").alias("value"))
        .filter("value IS NOT NULL")
    )
    is_annual = F.col("metric").isin(*ANNUAL_METRICS) & (
        F.month("period") == QUARTER_END_MONTHS["Mar"]
    )
    is_quarterly = F.col("metric").isin(*QUARTERLY_METRICS) & (
        ~is_annual | F.lit(march_in_both)
    )
    freqs = F.array_compact(
        F.array(F.when(is_annual, "annual"), F.when(is_quarterly, "quarterly"))
    )
    return observations.select(
        *company_keys, "metric", F.explode(freqs).alias("freq"), "period", "value"
    )


def compute_series_measures(
    series: DataFrame,
    company_keys: Sequence[str] = SYMBOL_KEY,
    max_slope: float = MAX_SLOPE,
) -> DataFrame:
    """Return one row per series: CAGR and slope if annual, variation and YoY change if quarterly.

    Growth lags count observations, not years. A series has at most four observations a year, which
    bounds the window partition size.
    """
    series_keys = [*company_keys, "metric", "freq"]
    age = (
        F.row_number().over(Window.partitionBy(*series_keys).orderBy(F.desc("period")))
        - 1
    )
    required_lags = sorted({0, len(QUARTER_END_MONTHS), *GROWTH_LAGS})
    aggregates = [
        "CAST(count(*) AS int) AS points",
        "regr_slope(value, year(period)) AS fitted",
        "max(abs(value)) AS magnitude",
        "count_if(value > 0) AS positives",
        "stddev_pop(IF(value > 0, value, NULL)) / avg(IF(value > 0, value, NULL)) AS spread",
        *(f"max(IF(age = {n}, value, NULL)) AS value_{n}" for n in required_lags),
        *(f"max(IF(age = {n}, period, NULL)) AS period_{n}" for n in required_lags),
    ]
    summary = (
        series.withColumn("age", age)
        .groupBy(*series_keys)
        .agg(*map(F.expr, aggregates))
    )
    rates = summary.selectExpr(
        "*",
        f"IF(abs(fitted) < {FLAT_SLOPE_TOLERANCE} * magnitude, 0, fitted) AS trend",
        *(f"""IF(value_0 >= {MIN_GROWTH_BASE} AND value_{n} >= {MIN_GROWTH_BASE},
                   pow(value_0 / value_{n}, try_divide(1, year(period_0) - year(period_{n}))) - 1,
                   NULL) AS rate_{n}""" for n in GROWTH_LAGS),
        """IF(month(period_0) = month(period_4) AND value_0 > 0 AND value_4 > 0,
              100 * (value_0 / value_4 - 1), NULL) AS change""",
    )
    is_annual = "freq = 'annual'"
    is_quarterly = "freq = 'quarterly'"
    has_valid_variation = f"positives >= 4 AND spread < {MAX_VARIATION}"
    return rates.selectExpr(
        *series_keys,
        "points",
        *(
            f"IF({is_annual} AND rate_{n} <= {MAX_GROWTH_RATE}, 100 * rate_{n}, NULL) AS cagr_{n}"
            for n in GROWTH_LAGS
        ),
        f"IF({is_annual} AND points >= 3 AND abs(trend) < {max_slope:e}, trend, NULL) AS slope",
        f"IF({is_quarterly} AND {has_valid_variation}, spread, NULL) AS variation",
        f"IF({is_quarterly} AND abs(change) < {MAX_YOY_PERCENT}, change, NULL) AS yoy",
    )


def list_company_feature_names(rule_book: RuleBook) -> list[str]:
    """List every feature name that `build_company_features` can produce."""
    return [
        *rule_book.keys_by_name("metric"),
        *(
            f"{metric}_{measure}"
            for metric in ANNUAL_METRICS
            for measure in ANNUAL_MEASURES
        ),
        *(
            f"{metric}_{measure}"
            for metric in QUARTERLY_METRICS
            for measure in QUARTERLY_MEASURES
        ),
    ]


def build_company_features(
    facts: DataFrame,
    rule_book: RuleBook,
    company_keys: Sequence[str] = SYMBOL_KEY,
    march_in_both: bool = False,
) -> DataFrame:
    """Return each company's available metrics and series measures as (feature, value) rows."""
    metrics = resolve_metrics(facts, rule_book, company_keys)
    measures = (
        compute_series_measures(
            extract_statement_series(facts, company_keys, march_in_both), company_keys
        )
        .unpivot(
            [*company_keys, "metric"],
            [*ANNUAL_MEASURES, *QUARTERLY_MEASURES],
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
    )
    return metrics.selectExpr(*company_keys, "metric AS feature", "value").unionByName(
        measures.selectExpr(
            *company_keys, "metric || '_' || measure AS feature", "value"
        )
    )
