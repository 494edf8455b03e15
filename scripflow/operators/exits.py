"""Label each signal with the first subsequent bar that hits its target or stop.

A trade may stay open for any number of bars, so joining signals to all later bars would be
quadratic. Instead, each bar is mapped to a band: the range of entry prices for which it triggers no
exit. Bands are intersected into a segment tree. The search ascends from the entry bar to the first
node whose band excludes the entry price, then descends to the exit bar. This takes only a few
one-to-one joins per trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scripflow.functions.numbers import TOLERANCE
from scripflow.operators.signals import PivotSettings
from scripflow.session import materialize

FAN_OUT = 64
FLOORS = ("buy_floor", "sell_floor")
CEILINGS = ("buy_ceiling", "sell_ceiling")


def label_bracket_exits(
    bars: DataFrame, settings: PivotSettings = PivotSettings(), fan_out: int = FAN_OUT
) -> DataFrame:
    """Label each signal from `with_pivot_signals` as 'target', 'stop', 'open' or 'unfilled'.

    A trade enters at the next bar's open. Its target and stop are offset from the entry price by a
    fraction of the previous close. A bar that hits both counts as a stop.
    """
    target = f"{settings.target}D * close_before"
    stop = f"{settings.stop}D * close_before"
    bands = materialize(bars).selectExpr(
        "*",
        f"high_price - {target} + {TOLERANCE} AS buy_floor",
        f"low_price + {stop} - {TOLERANCE} AS buy_ceiling",
        f"high_price - {stop} + {TOLERANCE} AS sell_floor",
        f"low_price + {target} - {TOLERANCE} AS sell_ceiling",
    )
    leaves = _nodes(bands, fan_out, "ts", "action", "open_price", "close_before")
    last_node_start = (leaves.agg(F.max("node")).first()[0] or 0) * fan_out

    signals = leaves.selectExpr(
        "symbol", "inline(filter(children, bar -> bar.action IS NOT NULL))"
    )
    trades = signals.selectExpr("symbol", "ts", "action", "position + 1 AS entry_bar")
    entries = _find_matching_child(
        trades, leaves, f"entry_bar div {fan_out}", "child.position = entry_bar"
    )
    trades = entries.selectExpr(*trades.columns, "found.open_price AS entry_price")

    stop_hit = """IF(action = 'buy',
                    entry_price >= found.buy_ceiling, entry_price <= found.sell_floor)"""
    fraction = f"IF({stop_hit}, -{settings.stop}D, {settings.target}D) * IF(action = 'buy', 1, -1)"
    return _find_first_breach(
        trades, leaves, "entry_bar", last_node_start, fan_out
    ).selectExpr(
        "symbol",
        "ts",
        "action",
        "entry_price",
        f"""CASE WHEN entry_price IS NULL THEN 'unfilled' WHEN found IS NULL THEN 'open'
                 WHEN {stop_hit} THEN 'stop' ELSE 'target' END AS outcome""",
        "found.ts AS exit_ts",
        f"entry_price + {fraction} * found.close_before AS exit_level",
        "CAST(found.position - entry_bar + 1 AS int) AS bars_held",
    )


def _nodes(bands: DataFrame, fan_out: int, *extra_cols: str) -> DataFrame:
    """Group every `fan_out` positions into a `node` with its `children` and intersected band."""
    child = F.struct("position", *FLOORS, *CEILINGS, *extra_cols)
    return materialize(
        bands.groupBy("symbol", F.expr(f"position div {fan_out} AS node")).agg(
            F.collect_list(child).alias("children"),
            *(F.max(name).alias(name) for name in FLOORS),
            *(F.min(name).alias(name) for name in CEILINGS),
        )
    )


def _find_matching_child(
    trades: DataFrame, nodes: DataFrame, node_expr: str, predicate: str
) -> DataFrame:
    """Set `found` to the first child of node `node_expr` that satisfies `predicate`."""
    return (
        trades.withColumn("node", F.expr(node_expr))
        .join(nodes.select("symbol", "node", "children"), ["symbol", "node"], "left")
        .withColumn(
            "found", F.expr(f"array_min(filter(children, child -> {predicate}))")
        )
        .drop("node", "children")
    )


def _find_first_breach(
    trades: DataFrame, nodes: DataFrame, start: str, last_position: int, fan_out: int
) -> DataFrame:
    """Set `found` to the first child at or after `start` whose band excludes the entry price."""
    is_breach = f"""child.position >= {start} AND IF(action = 'buy',
                      entry_price <= child.buy_floor OR entry_price >= child.buy_ceiling,
                      entry_price <= child.sell_floor OR entry_price >= child.sell_ceiling)"""
    start_node = f"(({start}) div {fan_out})"
    searched = _find_matching_child(trades, nodes, start_node, is_breach)
    if last_position < fan_out:
        return searched
    searched = materialize(searched)
    parents = _nodes(nodes.withColumnRenamed("node", "position"), fan_out)
    unmatched = searched.filter("found IS NULL")
    ascended = _find_first_breach(
        unmatched, parents, f"{start_node} + 1", last_position // fan_out, fan_out
    )
    descended = _find_matching_child(
        ascended, nodes, f"nvl(found.position, {start_node})", is_breach
    )
    return searched.filter("found IS NOT NULL").unionByName(descended)
