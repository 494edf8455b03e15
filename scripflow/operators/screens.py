"""Percentile-rank screens for momentum, quality and value, and the portfolio that combines them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.functions.amounts import parse_suffixed_amount
from scripflow.functions.expressions import nested_literal
from scripflow.functions.numbers import clip, finite, round_for_ranking, safe_divide
from scripflow.functions.symbols import ensure_ticker
from scripflow.operators.facts import collect_first_matches
from scripflow.operators.ranking import with_percentile_rank, top_n_per_group
from scripflow.sources.rules import RuleBook

FIELDS = (
    "price",
    "pe",
    "roce",
    "roe",
    "opm",
    "debt_to_equity",
    "div_yield",
    "sales_2024",
    "sales_2021",
    "profit_2024",
    "profit_2021",
    "interest_coverage",
)
COMPUTED_INPUTS = ("momentum", "profit_cagr", "sales_cagr", "peg")
MIN_PRICE = 20.0
# Growth rate, in percent, used as the PEG denominator when profit growth is zero.
NOMINAL_GROWTH = 0.1


class ScreenTerm(NamedTuple):
    """A weighted input of a screen. `missing_rank` is the default rank when the input is NULL."""

    column: str
    weight: float
    missing_rank: float
    lower_is_better: bool = False


Strategies = Mapping[str, Sequence[ScreenTerm]]

# Order matters: a stock selected by several strategies is attributed to the first.
STRATEGIES: Strategies = {
    "momentum": (
        ScreenTerm("profit_cagr", 0.3, 0.5),
        ScreenTerm("sales_cagr", 0.3, 0.5),
        ScreenTerm("roce", 0.2, 0.5),
        ScreenTerm("momentum", 0.2, 0.5),
    ),
    "quality": (
        ScreenTerm("roce", 0.3, 0.0),
        ScreenTerm("roe", 0.2, 0.0),
        ScreenTerm("opm", 0.2, 0.0),
        ScreenTerm("debt_to_equity", 0.2, 0.5, lower_is_better=True),
        ScreenTerm("interest_coverage", 0.1, 0.5),
    ),
    "value": (
        ScreenTerm("pe", 0.4, 1.0, lower_is_better=True),
        ScreenTerm("peg", 0.3, 1.0, lower_is_better=True),
        ScreenTerm("div_yield", 0.3, 0.0),
    ),
}


def resolve_screen_fields(
    facts: DataFrame, rule_book: RuleBook, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return one row per symbol, using each field's first matching key even if it fails to parse."""
    matches = rule_book.match(facts, "screen").withColumn(
        "name", F.col("rule.rule_name")
    )
    value = parse_suffixed_amount(F.col("num_value"), F.col("text_value")).alias(
        "value"
    )
    first_matches = collect_first_matches(
        facts, matches, F.struct("rule.rule_id", value)
    )
    return first_matches.selectExpr(
        "symbol", *(f"found.{name}.value AS {name}" for name in fields)
    )


def overlay_quotes(
    fields: DataFrame, quotes: DataFrame, momentum: DataFrame
) -> DataFrame:
    """Prefer the latest quoted price to the snapshot's, and add `mcap`, `beta` and `momentum`."""
    quote_cols = (
        finite(n).alias(n) for n in ("current_price", "previous_close", "mcap", "beta")
    )
    latest_quotes = quotes.groupBy("ticker").agg(
        F.max(F.struct("quoted_at", "quote_id", *quote_cols)).alias("quote")
    )
    return (
        fields.withColumn("ticker", ensure_ticker("symbol"))
        .join(latest_quotes, "ticker", "left")
        .join(momentum.select("ticker", "momentum"), "ticker", "left")
        .withColumn(
            "price", F.coalesce("quote.current_price", "quote.previous_close", "price")
        )
        .select(*fields.columns, "quote.mcap", "quote.beta", "momentum")
        .fillna(0.0, ["momentum", "div_yield"])
    )


def drop_penny_stocks(stocks: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Drop stocks priced at or under `min_price`, and those without a price."""
    return stocks.filter(F.col("price") > min_price)


def penny_stock_report(stocks: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Return one row with the number of stocks that `drop_penny_stocks` keeps and drops."""
    kept_count = F.count_if(F.col("price") > min_price)
    return stocks.agg(
        kept_count.alias("kept"), (F.count("*") - kept_count).alias("dropped")
    )


def with_growth_and_peg(
    stocks: DataFrame,
    start_year: int = 2021,
    end_year: int = 2024,
    positive_only: bool = False,
) -> DataFrame:
    """Add profit and sales CAGR between two fixed years, and the PEG ratio.

    A widening loss counts as growth, and a negative P/E or PEG ranks as cheapest unless
    `positive_only` replaces it with NULL.
    """

    def cagr(metric: str) -> Column:
        ratio = safe_divide(f"{metric}_{end_year}", f"{metric}_{start_year}")
        return F.when(ratio >= 0, (F.pow(ratio, 1 / (end_year - start_year)) - 1) * 100)

    divisor = F.when(F.col("profit_cagr") == 0, NOMINAL_GROWTH).otherwise(
        F.col("profit_cagr")
    )
    enriched = stocks.withColumns(
        {"profit_cagr": cagr("profit"), "sales_cagr": cagr("sales")}
    ).withColumn("peg", safe_divide("pe", divisor))
    if not positive_only:
        return enriched
    return enriched.withColumns(
        {
            "pe": F.expr("IF(pe > 0, pe, NULL)"),
            "peg": F.expr("IF(pe > 0 AND peg > 0, peg, NULL)"),
        }
    )


def screen_scores(
    candidates: DataFrame, strategies: Strategies = STRATEGIES
) -> DataFrame:
    """Compute a `<strategy>_score` per symbol and strategy from exact percentile ranks."""
    inputs = _select_ranking_inputs(candidates, strategies)
    names = inputs.columns[1:]
    ranks = with_percentile_rank(
        inputs.unpivot("symbol", names, "input", "value"), ["input"], "symbol"
    )
    pivoted_ranks = ranks.groupBy("symbol").agg(
        *(
            F.expr(f"max(IF(input = '{name}', pct_rank, NULL)) AS {name}")
            for name in names
        )
    )
    return _compute_weighted_scores(pivoted_ranks, strategies)


def approximate_screen_scores(
    candidates: DataFrame, strategies: Strategies = STRATEGIES, num_quantiles: int = 128
) -> DataFrame:
    """Approximate `screen_scores` with one quantile sketch per input, avoiding a sort or shuffle.

    Ranks are estimated from `num_quantiles` evenly spaced quantiles, with an error of at most
    0.6 / `num_quantiles`.
    """
    inputs = _select_ranking_inputs(candidates, strategies)
    names = inputs.columns[1:]
    probabilities = nested_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    sketches = (
        F.struct(
            F.count(name).alias("size"),
            F.percentile_approx(name, probabilities, 20 * num_quantiles).alias("at"),
        )
        for name in names
    )
    sketch_array = inputs.agg(F.array(*sketches)).scalar()
    rank_exprs = (
        f"""IF({name} IS NULL, NULL,
               aggregate(sketches[{i}].at, 0D, (sum, cut) -> sum + sign({name} - cut)) / {2 * num_quantiles}
               + 0.5D + 0.5D / sketches[{i}].size) AS {name}"""
        for i, name in enumerate(names)
    )
    ranked = inputs.withColumn("sketches", sketch_array).selectExpr(
        "symbol", *rank_exprs
    )
    return _compute_weighted_scores(
        ranked.withColumns({name: clip(name, 0.0, 1.0) for name in names}), strategies
    )


def top_per_strategy(
    scores: DataFrame, candidates: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` stocks per strategy, with their price, P/E and ROCE."""
    strategies = [name.removesuffix("_score") for name in scores.columns[1:]]
    unpivoted = scores.toDF("symbol", *strategies).unpivot(
        "symbol", strategies, "strategy", "score"
    )
    top_stocks = top_n_per_group(
        unpivoted, ["strategy"], [round_for_ranking("score").desc(), "symbol"], count
    )
    # Safe to broadcast: at most `count` rows per strategy.
    return candidates.join(F.broadcast(top_stocks), "symbol").select(
        "strategy", "position", "symbol", "price", "pe", "roce", "score"
    )


def build_combined_portfolio(
    picks: DataFrame, strategies: Strategies = STRATEGIES, count: int = 10
) -> DataFrame:
    """Return the top `count` stocks from the small output of `top_per_strategy`.

    Stocks are deduplicated by symbol, keeping the row of the first strategy that selected them.
    """
    precedence = F.array_position(F.lit(list(strategies)), F.col("strategy"))
    pick = F.struct(-round_for_ranking("score"), "symbol", "strategy", "price", "score")
    return (
        picks.groupBy("symbol")
        .agg(F.min_by(pick, precedence).alias("pick"))
        .agg(F.slice(F.sort_array(F.collect_list("pick")), 1, count).alias("best"))
        .select(F.posexplode("best").alias("index", "pick"))
        .selectExpr(
            "pick.symbol",
            "index + 1 AS position",
            "pick.strategy",
            "pick.price",
            "pick.score",
        )
    )


def _select_ranking_inputs(candidates: DataFrame, strategies: Strategies) -> DataFrame:
    names = dict.fromkeys(
        term.column for terms in strategies.values() for term in terms
    )
    inputs = (
        round_for_ranking(name).alias(name) if name in COMPUTED_INPUTS else name
        for name in names
    )
    return candidates.select("symbol", *inputs)


def _compute_weighted_scores(ranks: DataFrame, strategies: Strategies) -> DataFrame:
    def weighted_rank_sql(term: ScreenTerm) -> str:
        rank = f"nvl({term.column}, {term.missing_rank}D)"
        return f"{term.weight}D * " + (
            f"(1 - {rank})" if term.lower_is_better else rank
        )

    score_exprs = (
        f"{' + '.join(map(weighted_rank_sql, terms))} AS {n}_score"
        for n, terms in strategies.items()
    )
    return ranks.selectExpr("symbol", *score_exprs)
