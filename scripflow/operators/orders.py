"""Size and price bracket orders from validated alerts. This module makes no broker calls."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import finite, is_price, price_or_null
from scripflow.operators.asof import asof_join
from scripflow.session import broadcast_if_small

MONEY_TYPE = "decimal(18,2)"
QUANTITY_LIMIT = float(2**63)
ORDER_SCHEMA = (
    "alert_id bigint, ts timestamp_ntz, ticker string, trading_symbol string, side string,"
    f" price double, quantity bigint, limit_price {MONEY_TYPE}, stop_distance {MONEY_TYPE},"
    f" target_distance {MONEY_TYPE}, trailing_stop {MONEY_TYPE}, order_type string, product string,"
    " validity string"
)


@dataclass(frozen=True)
class OrderSettings:
    """Configuration for converting alerts to orders.

    Stop and target are distances from the entry price: in points if that setting is nonzero,
    otherwise as a percentage of the price. The limit price is offset from the alert price by the
    fraction `price_buffer`.
    """

    passphrase: str | None = field(default=None, repr=False)
    default_quantity: int = 1
    stop_points: float = 0.0
    target_points: float = 0.0
    stop_percent: float = 0.5
    target_percent: float = 1.0
    trailing_stop: float | None = None
    price_buffer: float = 0.002
    tick_size: float = 0.05


def fill_alert_price(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add `price` and `price_source`, falling back to the last trade if the alert has no price."""
    priced = alerts.filter("alert_price > 0")
    unpriced = alerts.filter("alert_price <= 0")
    cutoffs = broadcast_if_small(
        unpriced.groupBy("symbol").agg(F.max("ts").alias("last_asked"))
    )
    trades = (
        ticks.filter(is_price("price"))
        .join(cutoffs, "symbol")
        .filter("ts <= last_asked")
        .select("symbol", "ts", F.struct("ts", "tick_id", "price").alias("event"))
    )
    tick_priced = asof_join(unpriced, trades, "symbol", "ts")
    return priced.selectExpr(
        "*", "alert_price AS price", "'alert' AS price_source"
    ).unionByName(
        tick_priced.selectExpr(*alerts.columns, "event.price", "'tick' AS price_source")
    )


def resolve_quantity(
    alerts: DataFrame, watchlist: DataFrame, default: int
) -> DataFrame:
    """Add `quantity`: the watchlist override, else the truncated alert quantity, else `default`."""
    overrides = (
        watchlist.filter("fixed_quantity IS NOT NULL")
        .select("symbol", "fixed_quantity")
        .distinct()
    )
    raw_qty = F.col("alert_quantity")
    alert_qty = F.when(raw_qty <= 0, default).when(
        raw_qty < QUANTITY_LIMIT, raw_qty.try_cast("bigint")
    )
    return (
        alerts.join(overrides, "symbol", "left")
        .withColumn("quantity", F.coalesce("fixed_quantity", alert_qty))
        .drop("fixed_quantity")
    )


def size_alerts(
    validated_alerts: DataFrame,
    ticks: DataFrame,
    watchlist: DataFrame,
    settings: OrderSettings,
) -> DataFrame:
    """Price and size accepted alerts, setting `outcome` to 'sized', 'no_price' or 'bad_quantity'.

    `validated_alerts` is read several times, so it should be materialized.
    """
    priced = fill_alert_price(validated_alerts.filter("outcome = 'accepted'"), ticks)
    outcome_sql = """CASE WHEN price IS NULL THEN 'no_price' WHEN quantity IS NULL THEN 'bad_quantity'
                      ELSE 'sized' END"""
    is_sized = F.col("outcome") == "sized"
    return (
        resolve_quantity(priced, watchlist, settings.default_quantity)
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumns(
            {
                c: F.when(is_sized, F.col(c))
                for c in ("price", "price_source", "quantity")
            }
        )
    )


def round_to_tick(price: Column, tick_size: Column | float) -> Column:
    """Round a price to the nearest multiple of the tick size, using half-even rounding."""
    return F.rint(price / tick_size) * tick_size


def limit_price(settings: OrderSettings) -> Column:
    """Return the alert price, buffered up for buys and down for sells to help the order fill."""
    buffer = settings.price_buffer
    factor = F.when(F.col("side") == "B", 1 + buffer).otherwise(1 - buffer)
    return F.bround(round_to_tick(F.col("price") * factor, settings.tick_size), 2)


def bracket_distance(points: float, percent: float, tick_size: float) -> Column:
    """Return the stop or target distance from the entry price, with a minimum of one tick."""
    distance = (
        F.lit(points)
        if points
        else round_to_tick(F.col("price") * percent / 100, tick_size)
    )
    return F.greatest(distance, F.lit(tick_size))


def clamp_to_quote(price: Column, quote: Column, default_tick_size: float) -> Column:
    """Round a price to the quote's tick size and clamp it to any circuit limits that are set."""
    tick_size = F.coalesce(price_or_null(quote["tick_size"]), F.lit(default_tick_size))
    capped = F.least(
        round_to_tick(price, tick_size), price_or_null(quote["high_circuit"])
    )
    clamped = F.greatest(capped, price_or_null(quote["low_circuit"]))
    return F.when(quote.isNull(), price).otherwise(clamped)


def build_bracket_orders(
    sized_alerts: DataFrame, quotes: DataFrame, settings: OrderSettings
) -> DataFrame:
    """Build one DAY limit bracket order per sized alert, clamped to the as-of quote's limits.

    `sized_alerts` is read several times, so it should be materialized.
    """
    alerts = sized_alerts.filter("outcome = 'sized'")
    limits = F.struct(
        "quoted_at", "quote_id", "tick_size", "high_circuit", "low_circuit"
    )
    events = quotes.select(
        "trading_symbol", F.col("quoted_at").alias("ts"), limits.alias("event")
    )
    tick_size = settings.tick_size
    amount_cols = {
        "limit_price": clamp_to_quote(limit_price(settings), F.col("event"), tick_size),
        "stop_distance": bracket_distance(
            settings.stop_points, settings.stop_percent, tick_size
        ),
        "target_distance": bracket_distance(
            settings.target_points, settings.target_percent, tick_size
        ),
        "trailing_stop": F.lit(settings.trailing_stop or None).cast("double"),
    }
    return (
        asof_join(alerts, events, "trading_symbol", "ts")
        .withColumns(amount_cols)
        .select(
            *(
                "alert_id",
                "ts",
                "ticker",
                "trading_symbol",
                "side",
                "price",
                "quantity",
            ),
            *(
                F.bround(finite(name), 2).try_cast(MONEY_TYPE).alias(name)
                for name in amount_cols
            ),
            F.lit("LIMIT").alias("order_type"),
            F.lit("BRACKET").alias("product"),
            F.lit("DAY").alias("validity"),
        )
    )
