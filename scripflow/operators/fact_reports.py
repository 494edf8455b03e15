"""Completeness reports for a fact snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.expressions import nested_literal
from scripflow.functions.numbers import finite
from scripflow.operators.facts import (
    collect_first_matches,
    numeric_facts,
    with_matching_names,
)
from scripflow.sources.rules import RuleBook

# The clipping bounds, the size cut-off and the median that the fundamental analysis uses.
REPORTED_QUANTILES = {"p01": 0.01, "p10": 0.10, "p50": 0.50, "p99": 0.99}


def coverage_report(facts: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Count the expected names that appear in any fact key, per company and category."""
    expected = {name: [name] for name in rule_book.keys("coverage")}
    categories = nested_literal(
        rule_book.keys_by_name("coverage"), "map<string, array<string>>"
    )
    matched = (
        with_matching_names(facts, expected)
        .groupBy("symbol")
        .agg(F.collect_set("name"))
    )
    companies = (
        facts.groupBy("symbol")
        .agg(F.count_distinct("fact_key").alias("data_points"))
        .join(matched.toDF("symbol", "present"), "symbol", "left")
    )
    return companies.select(
        "*", F.explode(categories).alias("category", "names")
    ).selectExpr(
        "symbol",
        "category",
        "data_points",
        "size(array_intersect(names, nvl(present, array()))) AS found",
        "size(names) AS wanted",
        "concat(found, '/', wanted) AS coverage",
    )


def ratio_catalog(key_rules: DataFrame) -> DataFrame:
    """Return the distinct ratio names in the 'catalog' rule set."""
    return key_rules.filter("rule_set = 'catalog'").select("fact_key").distinct()


def snapshot_summary(facts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Return a single row with the snapshot's company and fact counts and the catalog size."""
    catalog_size = ratio_catalog(key_rules).agg(F.count("*")).scalar()
    return (
        facts.groupBy("symbol")
        .agg(F.count_distinct("fact_key").alias("keys"))
        .agg(F.count("*").alias("companies"), F.expr("coalesce(sum(keys), 0) AS facts"))
        .withColumn("facts_per_company", F.try_divide("facts", "companies"))
        .withColumn("catalog_names", catalog_size)
    )


def key_ratio_audit(facts: DataFrame, rule_book: RuleBook) -> DataFrame:
    """Find each company's first exact match for each key ratio, else its first substring match."""
    ratio_names = rule_book.keys("audit")
    matches = with_matching_names(facts, {name: [name] for name in ratio_names})
    is_partial = (F.lower("name") != F.lower("fact_key")).alias("partial")
    candidate = F.struct(is_partial, "ord", "fact_key", "num_value", "text_value")
    return (
        collect_first_matches(facts, matches, candidate)
        .withColumn("wanted", F.explode(nested_literal(ratio_names, "array<string>")))
        .withColumn("fact", F.expr("found[wanted]"))
        .select(
            "symbol",
            "wanted",
            F.expr(
                """CASE WHEN fact IS NULL THEN 'not_found' WHEN fact.partial THEN 'partial'
                        ELSE 'exact' END AS match_kind"""
            ),
            F.col("fact.fact_key").alias("matched_key"),
            finite("fact.num_value").alias("num_value"),
            "fact.text_value",
        )
    )


def approximate_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of every numeric key in one pass, with mergeable sketches."""
    accuracy = round(4 / rank_error)
    estimates = F.percentile_approx(
        "value", list(REPORTED_QUANTILES.values()), accuracy
    )
    return (
        numeric_facts(facts.filter(finite("num_value").isNotNull()))
        .groupBy("fact_key")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr(
            "fact_key",
            "n",
            *(f"estimates[{i}] AS {q}" for i, q in enumerate(REPORTED_QUANTILES)),
        )
    )
