"""Parsers for amounts in the formats used by Indian financial websites.

Each consumer needs a different parser: the crawl preserves the page's units, the fundamental
analysis converts to rupees, and the screens handle abbreviated unit suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scripflow.functions.expressions import let, remove_substrings, trim_whitespace
from scripflow.functions.numbers import finite, parse_decimal

CRORE = 1e7
LAKH = 1e5
THOUSAND = 1e3

# Formatting characters to strip before parsing a number.
FORMATTING_CHARS = "₹,%"
# Placeholders that scraped pages use for missing values.
NULL_PLACEHOLDERS = ("", "-", "--", "None", "N/A", "NaN")


def parse_scraped_number(raw: Column) -> Column:
    """Parse a scraped cell without unit scaling: '₹ 1,200 Cr.' becomes 1200."""
    cleaned = F.translate(raw, FORMATTING_CHARS, "")
    return finite(
        parse_decimal(F.regexp_replace(cleaned, r"(?U)\s++(?:(?:Cr|Lac)\.?)?", ""))
    )


def parse_amount(
    number: Column, text: Column, multiplier: Column | float = 1.0
) -> Column:
    """Parse a fact's value and scale it by `multiplier`, unless its text specifies a unit.

    '₹ 1,200 Cr.' is 1.2e10, '5 Lakh' is 5e5, '300 / 200' is 1.5 and '(12)' is -12.
    """

    def parse_and_scale(cleaned: Column) -> Column:
        without_crore = remove_substrings(cleaned, "Cr.")
        scale = (
            F.when(without_crore.rlike("Lac|Lakh"), LAKH)
            .when(cleaned.contains("Cr."), CRORE)
            .otherwise(multiplier)
        )
        return (
            let(
                F.split(remove_substrings(without_crore, "Lac", "Lakh"), "/"),
                _parse_fraction_or_number,
            )
            * scale
        )

    parsed = let(
        F.translate(trim_whitespace(text), FORMATTING_CHARS + " ", ""), parse_and_scale
    )
    return F.when(number.isNotNull(), finite(number * multiplier)).otherwise(
        let(parsed, finite)
    )


def _parse_fraction_or_number(sides: Column) -> Column:
    left = sides[0]
    numerator = parse_decimal(left)
    denominator = parse_decimal(F.get(sides, 1))
    has_parens = left.contains("(") & left.contains(")")
    return (
        F.when(F.size(sides) > 2, None)
        .when(
            numerator.isNotNull() & denominator.isNotNull(),
            F.try_divide(numerator, denominator),
        )
        .when(
            has_parens, parse_decimal(F.concat(F.lit("-"), F.translate(left, "()", "")))
        )
        .otherwise(numerator)
    )


def parse_suffixed_amount(number: Column, text: Column) -> Column:
    """Parse a fact's value, applying any crore, lakh or thousand suffix: '5 Cr', '5L' or '2K'."""

    def parse_and_scale(cleaned: Column) -> Column:
        suffix = (
            F.when(cleaned.contains("CR"), "CR")
            .when(cleaned.contains("L"), "L")
            .otherwise("K")
        )
        scale = (
            F.when(cleaned.contains("CR"), CRORE)
            .when(cleaned.contains("L"), LAKH)
            .when(cleaned.contains("K"), THOUSAND)
            .otherwise(1.0)
        )
        return parse_decimal(trim_whitespace(F.replace(cleaned, suffix))) * scale

    parsed = let(F.translate(F.upper(text), FORMATTING_CHARS, ""), parse_and_scale)
    return let(F.coalesce(number, parsed), finite)
