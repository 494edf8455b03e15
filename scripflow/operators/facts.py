"""Operators for the long-format fact table: symbol, fact_key, ord, num_value and text_value.

The set of keys is unbounded, and `ord` is a key's position within its company's facts. Lookups
aggregate with `min` or `max`, so duplicates are merged before the shuffle and need no separate
deduplication pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.amounts import CRORE, parse_amount
from scripflow.functions.expressions import nested_literal
from scripflow.functions.numbers import finite
from scripflow.session import broadcast_if_small
from scripflow.sources.rules import RuleBook

# Text values that are treated as empty and excluded from snapshots.
EMPTY_TEXTS = ("", "None", "N/A")

METADATA_KEYS = ("Ticker", "Data URL", "Last Updated")
FACT_COUNT_KEY = "Total Ratios Found"

# `ord` offsets that sort derived facts after the page's original facts, in pipeline order.
FIRST_ALIAS_ORD = 1 << 60
FIRST_RATIO_ORD = 2 << 60
FIRST_METADATA_ORD = 3 << 60
FACT_COUNT_ORD = 4 << 60


def sanitize_facts(facts: DataFrame) -> DataFrame:
    """Replace non-finite numbers with NULL and deduplicate the facts."""
    return facts.withColumn("num_value", finite("num_value")).distinct()


def numeric_facts(facts: DataFrame) -> DataFrame:
    """Return deduplicated (symbol, fact_key, value) rows; text and non-finite values are NULL."""
    values_df = facts.select("symbol", "fact_key", finite("num_value").alias("value"))
    return values_df.dropDuplicates(["symbol", "fact_key"])


def filter_non_empty_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts that have a finite number or non-empty text."""
    return facts.filter(
        finite("num_value").isNotNull() | ~F.col("text_value").isin(*EMPTY_TEXTS)
    )


def normalize_amounts(facts: DataFrame) -> DataFrame:
    """Parse each fact as an amount, both in base units and as a statement line item in crore."""
    num_value = F.col("num_value")
    text_value = F.col("text_value")
    amounts_df = facts.select(
        "symbol",
        "fact_key",
        parse_amount(num_value, text_value).alias("amount"),
        parse_amount(num_value, text_value, CRORE).alias("amount_if_crore"),
    )
    return amounts_df.dropDuplicates(["symbol", "fact_key"])


def with_matching_names(
    facts: DataFrame, phrases_by_name: Mapping[str, Sequence[str]], exact: bool = False
) -> DataFrame:
    """Return one row per fact and `name` with a phrase that matches the fact's key, ignoring case.

    Keys repeat across companies, so matching runs only once per distinct key.
    """
    lower_phrases = {
        name: [phrase.lower() for phrase in phrases]
        for name, phrases in phrases_by_name.items()
    }
    predicate = "lower_key = phrase" if exact else "contains(lower_key, phrase)"
    names_sql = f"map_keys(map_filter(rules, (name, phrases) -> exists(phrases, phrase -> {predicate})))"
    matches_df = (
        facts.select("fact_key")
        .distinct()
        .withColumn("lower_key", F.lower("fact_key"))
        .withColumn(
            "rules", nested_literal(lower_phrases, "map<string, array<string>>")
        )
        .selectExpr("fact_key", f"explode({names_sql}) AS name")
    )
    return facts.join(broadcast_if_small(matches_df), "fact_key")


def collect_first_matches(
    facts: DataFrame, matches_df: DataFrame, candidate: Column
) -> DataFrame:
    """Return one row per symbol in `facts`, with `found` mapping `name` to its minimum candidate.

    The map size is bounded by the number of names, regardless of how many matches a symbol has.
    """
    first_matches_df = (
        matches_df.groupBy("symbol", "name")
        .agg(F.min(candidate).alias("first"))
        .groupBy("symbol")
        .agg(F.expr("map_from_entries(collect_list(struct(name, first))) AS found"))
    )
    return facts.select("symbol").distinct().join(first_matches_df, "symbol", "left")


def build_alias_facts(
    facts: DataFrame, rule_book: RuleBook, exact: bool = False
) -> DataFrame:
    """For each canonical name, copy the last fact whose key contains one of its aliases.

    Matching is by substring, so short aliases also match inside words ('ev' matches 'Revenue').
    Set `exact` to require a match on the whole key.
    """
    aliases = rule_book.keys_by_name("alias")
    name_position = F.array_position(
        nested_literal(list(aliases), "array<string>"), F.col("name")
    )
    return (
        with_matching_names(facts, aliases, exact)
        .groupBy("symbol", "name")
        .agg(
            F.max(F.struct("ord", "fact_key", "num_value", "text_value")).alias(
                "source"
            )
        )
        .select(
            "symbol",
            F.col("name").alias("fact_key"),
            (name_position + FIRST_ALIAS_ORD).alias("ord"),
            finite("source.num_value").alias("num_value"),
            "source.text_value",
            F.col("source.fact_key").alias("source_key"),
        )
    )


def map_aliases(
    facts: DataFrame, rule_book: RuleBook, exact: bool = False
) -> DataFrame:
    """Deduplicate the facts and upsert the `build_alias_facts` rows, which set `source_key`."""
    canonical_names = list(rule_book.keys_by_name("alias"))
    original_df = sanitize_facts(facts).withColumn(
        "source_key", F.lit(None).cast("string")
    )
    return upsert_facts(
        original_df, build_alias_facts(facts, rule_book, exact), canonical_names
    )


def unpivot_to_facts(
    df: DataFrame, exprs_by_key: Mapping[str, Column], value_col: str, first_ord: int
) -> DataFrame:
    """Unpivot expressions over one row per symbol into facts, with their values in `value_col`."""
    values_by_key = F.map_from_arrays(
        F.lit(list(exprs_by_key)), F.array(*exprs_by_key.values())
    )
    return (
        df.select(
            "symbol", F.posexplode(values_by_key).alias("ord", "fact_key", value_col)
        )
        .filter(F.col(value_col).isNotNull())
        .withColumn("ord", F.col("ord") + first_ord)
    )


def upsert_facts(
    facts: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert facts for the given keys. An existing key takes the new value and keeps its position.

    Facts with any other key pass through without a shuffle.
    """
    is_affected = F.col("fact_key").isin(list(keys))
    value_cols = facts.drop("symbol", "fact_key", "ord").columns
    merged_df = (
        facts.filter(is_affected)
        .unionByName(
            updates_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("symbol", "fact_key")
        .agg(
            F.min("ord").alias("ord"),
            F.max(F.struct("is_new", *value_cols)).alias("winner"),
        )
        .select("symbol", "fact_key", "ord", *(f"winner.{name}" for name in value_cols))
    )
    return facts.filter(~is_affected).unionByName(merged_df)


def build_page_metadata_facts(outcomes_df: DataFrame) -> DataFrame:
    """Build ticker, source URL and fetch time facts for each successfully fetched page."""
    timestamp = F.regexp_extract(F.col("fetched_at").cast("string"), r"^[^.]+", 0)
    metadata = dict(
        zip(
            METADATA_KEYS,
            (F.col("symbol"), F.col("url"), F.translate(timestamp, " ", "T")),
        )
    )
    return unpivot_to_facts(
        outcomes_df.filter("outcome = 'ok'"), metadata, "text_value", FIRST_METADATA_ORD
    )


def finalize_facts(facts: DataFrame) -> DataFrame:
    """Drop empty facts and append each company's count of the remaining facts."""
    non_empty_df = filter_non_empty_facts(facts)
    count_exprs = {FACT_COUNT_KEY: F.col("count").cast("double")}
    counts_df = unpivot_to_facts(
        non_empty_df.groupBy("symbol").count(), count_exprs, "num_value", FACT_COUNT_ORD
    )
    other_facts_df = non_empty_df.filter(F.col("fact_key") != FACT_COUNT_KEY)
    return other_facts_df.unionByName(counts_df, allowMissingColumns=True)
