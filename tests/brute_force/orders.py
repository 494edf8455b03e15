"""Reference implementation that converts alerts to orders one at a time."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

from tests.brute_force.documents import NUMBER_PATTERN, parse_json_object
from tests.odd_rows import PASSPHRASE
from tests.support import group_rows, read_input_rows

ORDER_COLUMNS = (
    "trading_symbol",
    "side",
    "quantity",
    "limit_price",
    "stop_distance",
    "target_distance",
)


def is_valid_price(value: float | None) -> bool:
    return value is not None and 0 < value < math.inf


def number(payload: dict, field: str) -> float | None:
    value = payload.get(field, 0)
    text = value.strip(" ") if isinstance(value, str) else repr(value)
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def validate(alert: dict) -> dict:
    payload = parse_json_object(alert["body"])
    row = {"alert_id": alert["alert_id"], "ts": alert["ts"]}
    rejected = row | dict.fromkeys(("symbol", "trading_symbol", "side", "alert_price"))
    if payload is None:
        return rejected | {"outcome": "malformed"}
    if payload.get("passphrase") != PASSPHRASE:
        return rejected | {"outcome": "unauthorized"}
    if number(payload, "price") is None:
        return rejected | {"outcome": "bad_price"}
    if not all(
        isinstance(payload.get(f), str) and payload[f] for f in ("action", "ticker")
    ):
        return rejected | {"outcome": "incomplete"}
    if payload["action"].lower() not in ("buy", "sell"):
        return rejected | {"outcome": "ignored"}
    symbol = payload["ticker"].upper().replace("NSE:", "").replace("BSE:", "")
    return row | {
        "outcome": "accepted",
        "symbol": symbol,
        "trading_symbol": f"{symbol}-EQ",
        "side": payload["action"][0].upper(),
        "alert_price": number(payload, "price"),
    }


class ReferenceOrderProcessor:
    """Size and price alerts using the input tables in a data directory."""

    def __init__(self, data_dir: str):
        self.alerts = list(
            {
                row["alert_id"]: row for row in read_input_rows(data_dir, "alerts")
            }.values()
        )
        self.ticks = group_rows(read_input_rows(data_dir, "ticks"), "symbol")
        self.quotes = group_rows(
            read_input_rows(data_dir, "broker_quotes"), "trading_symbol"
        )
        self.fixed = {
            row["symbol"]: row["fixed_quantity"]
            for row in read_input_rows(data_dir, "watchlist")
        }

    def size(self, alert: dict) -> dict:
        validated = validate(alert)
        row = {name: validated[name] for name in ("alert_id", "symbol", "side")}
        rejected = row | dict.fromkeys(("price", "price_source", "quantity"))
        price, source = validated["alert_price"], "alert"
        if price <= 0:
            ticks = self.ticks[row["symbol"]]
            prior_ticks = [
                t
                for t in ticks
                if is_valid_price(t["price"]) and t["ts"] <= alert["ts"]
            ]
            if not prior_ticks:
                return rejected | {"outcome": "no_price"}
            price = max(prior_ticks, key=lambda t: (t["ts"], t["tick_id"]))["price"]
            source = "tick"
        quantity = self.fixed.get(row["symbol"])
        if quantity is None:
            requested_quantity = number(parse_json_object(alert["body"]), "quantity")
            if requested_quantity is None or requested_quantity >= 2**63:
                return rejected | {"outcome": "bad_quantity"}
            quantity = int(requested_quantity) if requested_quantity > 0 else 1
        return row | {
            "outcome": "sized",
            "price": price,
            "price_source": source,
            "quantity": quantity,
        }

    def decide(self, alert: dict) -> dict:
        row = validate(alert)
        if row["outcome"] == "accepted":
            row |= self.size(alert)
        if row["outcome"] != "sized":
            return {
                "alert_id": row["alert_id"],
                "outcome": row["outcome"],
            } | dict.fromkeys(ORDER_COLUMNS)
        price = row["price"]
        limit = round(
            _round_to_tick(price * (1.002 if row["side"] == "B" else 0.998), 0.05), 2
        )
        prior_quotes = [
            q
            for q in self.quotes[row["trading_symbol"]]
            if q["quoted_at"] <= alert["ts"]
        ]
        if prior_quotes:
            quote = max(prior_quotes, key=lambda q: (q["quoted_at"], q["quote_id"]))
            limit = _round_to_tick(
                limit,
                quote["tick_size"] if is_valid_price(quote["tick_size"]) else 0.05,
            )
            limit = (
                min(limit, quote["high_circuit"])
                if is_valid_price(quote["high_circuit"])
                else limit
            )
            limit = (
                max(limit, quote["low_circuit"])
                if is_valid_price(quote["low_circuit"])
                else limit
            )
        row["limit_price"] = _round_money(limit)
        row["stop_distance"] = _round_money(
            max(_round_to_tick(price * 0.5 / 100, 0.05), 0.05)
        )
        row["target_distance"] = _round_money(
            max(_round_to_tick(price / 100, 0.05), 0.05)
        )
        return {"outcome": "ordered"} | {
            name: row[name] for name in ("alert_id", *ORDER_COLUMNS)
        }


def _round_to_tick(value: float, tick_size: float) -> float:
    return round(value / tick_size, 0) * tick_size


def _round_money(value: float) -> Decimal | None:
    return (
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        if value < 1e16
        else None
    )
