"""Serialize signals as JSON trade alerts, and parse, authenticate and normalise incoming alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.messages import (
    get_number_field,
    parse_message,
    get_string_field,
)
from scripflow.functions.symbols import (
    EXCHANGE_PREFIXES,
    from_chart_name,
    to_trading_symbol,
)

TEXT_FIELDS = ("passphrase", "action", "ticker")
NUMBER_FIELDS = ("price", "quantity")
EXCHANGE = EXCHANGE_PREFIXES[0]


def pivot_alert_body(passphrase: str, quantity: int) -> Column:
    """Build the JSON body from `symbol`, `action` and `price`, with an exchange-prefixed ticker."""
    return F.to_json(
        F.struct(
            "action",
            F.concat(F.lit(EXCHANGE), "symbol").alias("ticker"),
            "price",
            F.lit(str(quantity)).alias("quantity"),
            F.lit(passphrase).alias("passphrase"),
        )
    )


def trend_alert_body(passphrase: str, symbol: Column) -> Column:
    """Build the JSON body from the `action`, `quantity` and `price` columns."""
    secret = F.lit(passphrase).alias("passphrase")
    return F.to_json(
        F.struct(secret, symbol.alias("ticker"), "action", "quantity", "price")
    )


def add_alert_envelope(
    signals: DataFrame, sent_at: Column, *extra_cols: Column | str
) -> DataFrame:
    """Wrap each row's `body` with the `alert_id` and `ts` columns that the order job reads.

    The id is a hash of the timestamp and body, so a re-emitted alert can be deduplicated.
    `extra_cols` are passed through and ignored by the order job.
    """
    alert_id = F.xxhash64(sent_at, "body").alias("alert_id")
    return signals.select(alert_id, sent_at.alias("ts"), "body", *extra_cols)


def validate_alerts(alerts: DataFrame, passphrase: str | None) -> DataFrame:
    """Validate each alert and set its `outcome` to 'accepted' or the first rejection reason.

    `symbol`, `trading_symbol`, `side`, `alert_price` and `alert_quantity` are populated only for
    accepted alerts. Missing numbers default to 0 and unparseable ones become NULL. Exit alerts are
    'ignored' because a bracket order includes its own exits. Authentication is skipped if no
    passphrase is configured. Validation is stateless, so it supports both batch and streaming.
    """
    body, message = F.col("body"), F.col("message")
    parsed = alerts.withColumn(
        "message", parse_message(body, TEXT_FIELDS + NUMBER_FIELDS)
    ).select(
        *alerts.columns,
        message.isNull().alias("malformed"),
        *(get_string_field(message, name).alias(name) for name in TEXT_FIELDS),
        *(
            get_number_field(message, body, name, absent=0.0).alias(name)
            for name in NUMBER_FIELDS
        ),
    )
    is_authenticated = (
        F.col("passphrase").eqNullSafe(passphrase) if passphrase else F.lit(True)
    )
    side = F.expr("CASE lower(action) WHEN 'buy' THEN 'B' WHEN 'sell' THEN 'S' END")
    outcome = (
        F.when(F.col("malformed"), "malformed")
        .when(~is_authenticated, "unauthorized")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.expr("nvl(action, '') = '' OR nvl(ticker, '') = ''"), "incomplete")
        .when(side.isNull(), "ignored")
        .otherwise("accepted")
    )
    order_cols = {
        "symbol": from_chart_name("ticker"),
        "trading_symbol": to_trading_symbol(from_chart_name("ticker")),
        "side": side,
        "alert_price": F.col("price"),
        "alert_quantity": F.col("quantity"),
    }
    is_accepted = F.col("outcome") == "accepted"
    return parsed.withColumn("outcome", outcome).select(
        *alerts.columns,
        "outcome",
        "ticker",
        *(F.when(is_accepted, value).alias(name) for name, value in order_cols.items()),
    )
