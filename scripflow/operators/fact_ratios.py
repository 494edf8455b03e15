"""Derive financial ratios from a company's raw facts, to complement those reported on its page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.expressions import remove_substrings, trim_whitespace
from scripflow.functions.numbers import finite, parse_decimal
from scripflow.operators.facts import FIRST_RATIO_ORD, unpivot_to_facts

# Fact key of each input: undated, or suffixed with the latest March or the trailing-year column.
UNDATED_KEYS = {
    "debt": "Debt",
    "borrowings": "Borrowings",
    "capital": "Equity Capital",
    "reserves": "Reserves",
    "cap": "Market Cap",
    "price": "Current Price",
    "book": "Book Value",
    "stated_pe": "Stock P/E",
    "stated_pb": "Price to book value",
}
ANNUAL_LABELS = {
    "annual_debt": "Debt",
    "annual_borrowings": "Borrowings+",
    "annual_capital": "Equity Capital",
    "annual_reserves": "Reserves",
    "annual_sales": "Sales+",
    "annual_profit": "Net Profit+",
}
TRAILING_LABELS = {"trailing_sales": "Sales+", "trailing_profit": "Net Profit+"}
# Inputs matched by case-insensitive substring against the fact keys for the latest March.
ANNUAL_PHRASES = {"assets": "current assets", "liabilities": "current liabilities"}

# The keys under which a snapshot stores the calculated ratios.
RATIO_KEYS = {
    "Debt to Equity": "debt_to_equity",
    "D/E": "debt_to_equity",
    "Current Ratio": "current_ratio",
    "Calculated P/E (TTM)": "calculated_pe",
    "Price to Sales (TTM)": "price_to_sales",
    "Calculated P/B": "calculated_pb",
    "Earnings Yield (TTM)": "earnings_yield",
}


def get_latest_periods(facts: DataFrame) -> DataFrame:
    """Return each symbol's latest financial `year` and the fact key of its `trailing_period`."""
    years = F.regexp_extract_all("fact_key", F.lit(r"\(Mar ([0-9]{4})\)")).cast(
        "array<int>"
    )
    latest = facts.groupBy("symbol").agg(
        F.lpad(F.max(F.array_max(years)), 4, "0").alias("year")
    )
    trailing = (
        facts.filter("contains(fact_key, 'TTM:') AND contains(fact_key, 'Column_')")
        .groupBy("symbol")
        .agg(F.expr("min(struct(ord, fact_key)).fact_key AS trailing_period"))
    )
    return latest.join(trailing, "symbol", "left")


def extract_ratio_inputs(facts: DataFrame) -> DataFrame:
    """Pivot inputs to one row per symbol. Each is a `number`/`text` struct, or NULL if missing."""
    predicates = {name: f"fact_key = '{key}'" for name, key in UNDATED_KEYS.items()}
    for name, label in ANNUAL_LABELS.items():
        predicates[name] = f"fact_key = '{label} (Mar ' || year || ')'"
    for name, label in TRAILING_LABELS.items():
        predicates[name] = f"fact_key = '{label} (' || trailing_period || ')'"
    for name, phrase in ANNUAL_PHRASES.items():
        predicates[name] = (
            f"contains(fact_key, 'Mar ' || year) AND fact_key RLIKE '(?i){phrase}'"
        )

    labels = [*UNDATED_KEYS.values(), *ANNUAL_LABELS.values()]
    has_phrase = F.col("fact_key").rlike("(?i)" + "|".join(ANNUAL_PHRASES.values()))
    is_input = F.substring_index("fact_key", " (", 1).isin(labels) | has_phrase
    value_expr = """CASE WHEN number IS NOT NULL THEN struct(number, CAST(NULL AS string) AS text)
                    WHEN text_value != '' THEN struct(number, text_value AS text) END AS value"""
    input_facts = (
        facts.filter(is_input)
        .withColumn("number", finite("num_value"))
        .selectExpr("symbol", "fact_key", "ord", value_expr)
        .distinct()
    )
    last_matches = (
        F.expr(
            f"max_by(value, struct(ord, fact_key)) FILTER (WHERE {predicate}) AS {name}"
        )
        for name, predicate in predicates.items()
    )
    return (
        get_latest_periods(facts)
        .join(input_facts, "symbol", "left")
        .groupBy("symbol", F.col("year").cast("int").alias("latest_year"))
        .agg(*last_matches)
    )


def with_balance_sheet_ratios(
    inputs: DataFrame, allow_zero_debt: bool = False
) -> DataFrame:
    """Add `debt_to_equity` and `current_ratio`.

    Debt and equity use the undated facts if all are present; otherwise both fall back to the latest
    year. Zero debt is treated as missing unless `allow_zero_debt` is set.
    """
    coalesce_fn = F.coalesce if allow_zero_debt else _coalesce_nonzero
    undated_debt = coalesce_fn("debt", "borrowings")
    has_undated = undated_debt.isNotNull() & F.expr(
        "capital IS NOT NULL AND reserves IS NOT NULL"
    )
    debt = F.when(has_undated, undated_debt).otherwise(
        coalesce_fn("annual_borrowings", "annual_debt")
    )
    equity = F.when(has_undated, F.expr("capital.number + reserves.number")).otherwise(
        F.expr("annual_capital.number + annual_reserves.number")
    )
    return inputs.withColumns(
        {"total_debt": debt["number"], "equity": equity}
    ).withColumns(
        {
            "debt_to_equity": _rounded_ratio("total_debt", "equity"),
            "current_ratio": _rounded_ratio("assets.number", "liabilities.number"),
        }
    )


def with_valuation_ratios(inputs: DataFrame) -> DataFrame:
    """Add P/E, price to sales, price to book and earnings yield.

    All four are NULL if any input fails to parse. P/E and price to book are populated only where
    they differ from the value reported on the page.
    """
    coalesced = inputs.withColumns(
        {
            "sales": _coalesce_nonzero("trailing_sales", "annual_sales"),
            "profit": _coalesce_nonzero("trailing_profit", "annual_profit"),
        }
    )
    to_strip = {"cap": (",", "Cr.")} | dict.fromkeys(
        ("price", "book", "sales", "profit"), (",",)
    )
    parsed = coalesced.withColumns(
        {f"{n}_read": _parse_numeric_input(n, *to_strip[n]) for n in to_strip}
    )
    all_parsed = F.expr(
        " AND ".join(f"({n} IS NULL OR {n}_read IS NOT NULL)" for n in to_strip)
    )

    def safe_ratio(numerator: str, denominator: str, scale: float = 1.0) -> Column:
        value = F.col(f"{numerator}_read")
        return F.when(
            all_parsed & (value != 0),
            _rounded_ratio(value, f"{denominator}_read", scale),
        )

    return parsed.withColumns(
        {
            "calculated_pe": F.nullif(
                safe_ratio("cap", "profit"), F.col("stated_pe.number")
            ),
            "price_to_sales": safe_ratio("cap", "sales"),
            "calculated_pb": F.nullif(
                safe_ratio("price", "book"), F.col("stated_pb.number")
            ),
            "earnings_yield": safe_ratio("profit", "cap", 100.0),
        }
    )


def calculate_ratio_facts(facts: DataFrame, allow_zero_debt: bool = False) -> DataFrame:
    """Calculate all available ratios and unpivot them into fact rows for a snapshot."""
    ratios = with_valuation_ratios(
        with_balance_sheet_ratios(extract_ratio_inputs(facts), allow_zero_debt)
    )
    ratio_cols = {key: F.col(name) for key, name in RATIO_KEYS.items()}
    return unpivot_to_facts(ratios, ratio_cols, "num_value", FIRST_RATIO_ORD)


def _coalesce_nonzero(preferred: str, fallback: str) -> Column:
    return F.expr(
        f"IF({preferred} IS NULL OR {preferred}.number <=> 0, {fallback}, {preferred})"
    )


def _parse_numeric_input(name: str, *to_strip: str) -> Column:
    from_text = parse_decimal(
        trim_whitespace(remove_substrings(f"{name}.text", *to_strip))
    )
    return F.coalesce(f"{name}.number", from_text)


def _rounded_ratio(
    numerator: Column | str, denominator: str, scale: float = 1.0
) -> Column:
    ratio = finite(F.try_divide(numerator, denominator) * scale)
    return F.when(F.col(denominator) > 0, F.bround(ratio, 2))
