"""Conversions between plain symbols, price-vendor tickers and broker trading symbols."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scripflow.functions.expressions import remove_substrings

VENDOR_SUFFIX = ".NS"
BROKER_SUFFIX = "-EQ"
EXCHANGE_PREFIXES = ("NSE:", "BSE:")


def to_ticker(symbol: Column | str) -> Column:
    """Append the vendor suffix: 'ABC' becomes 'ABC.NS'."""
    return F.concat(symbol, F.lit(VENDOR_SUFFIX))


def from_ticker(ticker: Column | str) -> Column:
    """Strip the vendor suffix: 'ABC.NS' becomes 'ABC'."""
    return F.regexp_replace(ticker, re.escape(VENDOR_SUFFIX) + r"\z", "")


def ensure_ticker(name: Column | str) -> Column:
    """Append the vendor suffix if it is missing: both 'ABC' and 'ABC.NS' become 'ABC.NS'."""
    return to_ticker(from_ticker(name))


def from_chart_name(name: Column | str) -> Column:
    """Uppercase the name and strip the exchange prefix: 'nse:abc' becomes 'ABC'."""
    return remove_substrings(F.upper(name), *EXCHANGE_PREFIXES)


def to_trading_symbol(symbol: Column | str) -> Column:
    """Append the broker suffix: 'ABC' becomes 'ABC-EQ'."""
    return F.concat(symbol, F.lit(BROKER_SUFFIX))
