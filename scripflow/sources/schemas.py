"""Input table schemas. Timestamps are in exchange local time, without a time zone."""

PRICE_COLUMNS_DDL = (
    "open_price double, high_price double, low_price double, close_price double"
)
FACT_COLUMNS_DDL = (
    "symbol string, fact_key string, ord bigint, num_value double, text_value string"
)
SNAPSHOT_FILE_DDL = "snapshot_id bigint, written_at timestamp_ntz, body string"

SCHEMAS = {
    "alerts": "alert_id bigint, ts timestamp_ntz, body string",
    "broker_quotes": (
        "quote_id bigint, trading_symbol string, quoted_at timestamp_ntz, ltp double,"
        " high_circuit double, low_circuit double, tick_size double"
    ),
    "company_facts": FACT_COLUMNS_DDL,
    "company_pages": (
        "fetch_id bigint, symbol string, url string, status int, fetched_at timestamp_ntz,"
        " html string"
    ),
    "daily_bars": f"ticker string, trade_date date, {PRICE_COLUMNS_DDL}",
    "desk_scores": "desk_id bigint, trade_date date, ticker string, score double",
    "intraday_bars": f"symbol string, ts timestamp_ntz, {PRICE_COLUMNS_DDL}",
    "key_rules": (
        "rule_id bigint, rule_set string, rule_name string, fact_key string, multiplier double"
    ),
    "market_quotes": (
        "quote_id bigint, ticker string, quoted_at timestamp_ntz, current_price double,"
        " previous_close double, mcap double, beta double"
    ),
    "snapshot_archive": SNAPSHOT_FILE_DDL,
    "snapshot_docs": SNAPSHOT_FILE_DDL,
    "ticks": (
        "tick_id bigint, symbol string, ts timestamp_ntz, received_at timestamp_ntz, price double"
    ),
    "watchlist": "symbol string, renamed_to string, blocked boolean, fixed_quantity bigint",
}
