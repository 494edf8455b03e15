"""Test alert validation, sizing and pricing."""

from __future__ import annotations

from decimal import Decimal

import pytest

from scripflow.operators.alerts import validate_alerts
from scripflow.operators.orders import OrderSettings, build_bracket_orders, size_alerts
from scripflow.plans import orders
from tests.brute_force.orders import ReferenceOrderProcessor, validate
from tests.odd_rows import NOON
from tests.support import assert_same_rows, make_df, to_records, drop_columns


@pytest.fixture(scope="module")
def desk(market) -> ReferenceOrderProcessor:
    return ReferenceOrderProcessor(market)


def place_orders(spark, bodies: list[str], settings: OrderSettings) -> list[dict]:
    alerts_df = make_df(
        spark,
        [(alert_id, NOON, body) for alert_id, body in enumerate(bodies)],
        "alerts",
    )
    ticks_df, watchlist_df, quotes_df = (
        make_df(spark, [], name) for name in ("ticks", "watchlist", "broker_quotes")
    )
    sized_df = size_alerts(
        validate_alerts(alerts_df, settings.passphrase),
        ticks_df,
        watchlist_df,
        settings,
    )
    return to_records(
        build_bracket_orders(sized_df, quotes_df, settings).orderBy("alert_id")
    )


def test_validation_assigns_first_matching_outcome(spark, market, desk):
    assert_same_rows(orders.validate_alerts(spark, market), map(validate, desk.alerts))


def test_accepted_alerts_are_priced_and_sized(spark, market, desk):
    accepted = [
        alert for alert in desk.alerts if validate(alert)["outcome"] == "accepted"
    ]
    assert_same_rows(orders.size_alerts(spark, market), map(desk.size, accepted))


def test_orders_use_ticks_and_quotes_as_of_alert_time(spark, market, desk, either_plan):
    expected = [
        row for row in map(desk.decide, desk.alerts) if row["outcome"] == "ordered"
    ]
    assert_same_rows(
        orders.bracket_orders(spark, market), drop_columns(expected, "outcome")
    )


def test_limit_prices_and_distances_are_rounded_to_tick_size(spark):
    cases = [("buy", 1000), ("sell", 1000), ("buy", 123.45), ("buy", 2)]
    bodies = [
        f'{{"action": "{side}", "ticker": "A", "price": {price}}}'
        for side, price in cases
    ]
    actual = [
        f"{row['limit_price']} {row['stop_distance']} {row['target_distance']}"
        for row in place_orders(spark, bodies, OrderSettings())
    ]
    assert actual == [
        "1002.00 5.00 10.00",
        "998.00 5.00 10.00",
        "123.70 0.60 1.25",
        "2.00 0.05 0.05",
    ]


def test_configured_points_quantity_and_trailing_stop_apply(spark):
    settings = OrderSettings(
        default_quantity=3, stop_points=4, target_percent=2, trailing_stop=1.5
    )
    (order,) = place_orders(
        spark, ['{"action": "buy", "ticker": "A", "price": 1000}'], settings
    )
    assert (order["quantity"], order["stop_distance"], order["target_distance"]) == (
        3,
        4,
        20,
    )
    assert (order["trailing_stop"], order["validity"]) == (Decimal("1.5"), "DAY")
