"""Edge-case rows for every input table. All data is synthetic, including the malformed values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import inf, nan

PASSPHRASE = "demo-phrase"
NOON = datetime(2024, 10, 1, 12)

AMOUNT_TEXTS = [
    *(
        "₹ 1,200 Cr.",
        "1200Cr.",
        "5 Cr",
        "5 Lac",
        "5 Lakh",
        "5L",
        "2K",
        "12.5%",
        "(12)",
        "(-12)",
    ),
    *(
        "300 / 200",
        "3/0",
        "3/x",
        "(3)/2",
        "1/2/3",
        "2Cr.Lac",
        "1d",
        "5f",
        "NaN",
        "1e999",
        ".5",
    ),
    *("5.", "+1E3", " 12\t", "1 2", "१२", "--", "", " ", "1e305Cr."),
]


def _make_facts(symbol: str, values: dict) -> list[tuple]:
    return [
        (symbol, key, position // 2, *((None, v) if isinstance(v, str) else (v, None)))
        for position, (key, v) in enumerate(values.items())
    ]


FACTS = [
    *_make_facts("ODDTEXT", {f"Note {n}": text for n, text in enumerate(AMOUNT_TEXTS)}),
    *_make_facts(
        "ODDVOID",
        {"Market Cap": None, "ROE": nan, "ROCE": inf, "Sector": "None", "": "N/A"},
    ),
    *_make_facts(
        "ODD\"Q'\\",
        {'a"b\\c': 'x"y\n', "café": "12", "CAFÉ": 1e-320, "😀": -0.0, "{}": "0}"},
    ),
    *_make_facts(
        "ODDCASE",
        {
            "market cap": 10.0,
            "MARKET CAP": "n.a.",
            "Stock P/E": "n.a.",
            "p/e": 9.0,
            "roe": 3.0,
        },
    ),
    *_make_facts(
        "ODDDEBT",
        {"Debt": 0.0, "Borrowings": 26.75, "Equity Capital": 1.0, "Reserves": 9.0}
        | {
            "Market Cap": "1,250 Cr.",
            "Current Price": 21.0,
            "Book Value": 8.0,
            "Stock P/E": 125.0,
        }
        | {
            "TTM: (Column_1)": 7.0,
            "Sales+ (TTM: (Column_1))": 0.0,
            "Sales+ (Mar 2024)": 400.0,
        }
        | {"Net Profit+ (TTM: (Column_1))": " 10 ", "CURRENT ASSETS (Mar 2024)": 5.0}
        | {
            "Other current assets (Mar 2024)": 1.0,
            "Current liabilities (Mar 2024)": 8.0,
        },
    )
    * 3,
    *_make_facts(
        "ODDYEARS.NS",
        {"Sales+ (Mar 0000)": 1.0, "Sales+ (Mar 1900)": 1.0, "Sales+ (Mar 2021)": 100.0}
        | {
            "Sales+ (Mar 2024)": 100.0,
            "Sales+ (mar 2023)": 5.0,
            "Sales+ (Mar 2022)\n": 5.0,
        }
        | {
            "Net Profit+ (Mar 2021)": -100.0,
            "Net Profit+ (Mar 2024)": -200.0,
            "Price": "2K",
        },
    ),
]


def _make_daily_bars(ticker: str, start_date: date, prices: list[tuple]) -> list[tuple]:
    return [
        (ticker, start_date + timedelta(days), *bar) for days, bar in enumerate(prices)
    ]


FLAT = [(50.0, 50.0, 50.0, 50.0)]
RISING_PRICES = [(50.0 + n, 51.7 + n, 49.4 + n, 51.3 + n) for n in range(40)]
INVALID_PRICES = [
    (nan, 2.0, 1.0, 1.5),
    (1.0, 1.0, 2.0, 1.5),
    (0.0, 2.0, 1.0, inf),
    (1.0, None, 1.0, -1.0),
]

DAILY_BARS = [
    *_make_daily_bars("ODDFLAT.NS", date(2024, 3, 1), FLAT * 60 + RISING_PRICES) * 2,
    *_make_daily_bars("ODDBAD.NS", date(2024, 9, 2), INVALID_PRICES),
    *_make_daily_bars("ODDSHUT.NS", date(2024, 9, 2), [(None, 2.0, 1.0, 1.5)] * 5),
    *_make_daily_bars("ODDYEARS.NS", date(2024, 9, 27), FLAT),
    *_make_daily_bars("ODDBARE", date(2024, 3, 8), RISING_PRICES[:5]),
]

INTRADAY_BARS = [
    (symbol, start_ts + timedelta(minutes=15 * i), *bar)
    for symbol, start_ts, prices in [
        ("ODDFLAT", datetime(2024, 9, 6, 5), FLAT * 90 + RISING_PRICES),
        ("ODDBAD", datetime(2024, 9, 6, 15), INVALID_PRICES * 2),
        # These bars span the hour skipped by daylight saving time in the session time zone.
        ("ODDBARE", datetime(2024, 3, 10, 1, 30), RISING_PRICES[:8]),
    ]
    for i, bar in enumerate(prices)
]

TICKS = [
    (
        -i,
        symbol,
        NOON + timedelta(seconds=offset),
        NOON + timedelta(seconds=offset + delay),
        price,
    )
    for i, (symbol, offset, delay, price) in enumerate(
        [
            *[
                ("ODDTIE", 0, 0, 10.0),
                ("ODDTIE", 0, 600, 11.0),
                ("ODDTIE", 1, 600.000001, 99.0),
            ],
            *[
                ("ODDTIE", 899.999999, 0, 12.0),
                ("ODDTIE", 900, 0, 13.0),
                ("oddtie", 5, -5, 1.0),
            ],
            *[("ODDNONE", 0, 0, nan), ("ODDNONE", 1, 0, None), ("ODDNONE", 2, 0, inf)],
        ],
        start=1,
    )
]


def make_alert_body(**overrides) -> str:
    """Return the JSON body of a valid buy alert, with the given fields overridden."""
    fields = {
        "passphrase": PASSPHRASE,
        "action": "buy",
        "ticker": "nse:oddtie",
    } | overrides
    return json.dumps(fields)


VALID_ALERT_BODY = make_alert_body()
ALERT_BODY_SUFFIXES = [
    ",}",
    ', "price": [1,]}',
    ', "price": 1e999}',
    ', "price": {"a": 1, "a": 2}}',
    ', "action": "SELL", "Price": null}',
    ', "note": "a \\" b\\\\", "pri\\u0063e": 7}',
]
PRICES = [None, True, [], "", " 1e2 ", "1,000", "~5", nan, -5, 0, 1e300, 1.7e308, 0.01]
QUANTITIES = [None, "7.9", 0.4, 0, -3, "lots", 1e19, 2**63, -1e30, 2**53]
TICKERS = ["", 504, "504", "BNSE:SE:oddnone", " ODDTIE", "ODDFIXED"]

ALERT_BODIES = [
    *(
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{VALID_ALERT_BODY}]",
        f"{VALID_ALERT_BODY} x",
        VALID_ALERT_BODY * 2,
        f"{VALID_ALERT_BODY},{VALID_ALERT_BODY}",
    ),
    VALID_ALERT_BODY.replace('"', "'"),
    *(VALID_ALERT_BODY[:-1] + suffix for suffix in ALERT_BODY_SUFFIXES),
    *(make_alert_body(price=price) for price in PRICES),
    *(make_alert_body(quantity=quantity) for quantity in QUANTITIES),
    *(make_alert_body(ticker=ticker) for ticker in TICKERS),
    make_alert_body(ticker="ODDFIXED", price=5, quantity=None),
    make_alert_body(action="close_all"),
    make_alert_body(action=1),
    make_alert_body(passphrase=[PASSPHRASE]),
    make_alert_body(items=2, seal={}),
]

SNAPSHOT_BODIES = [
    *(None, "", "{}", "[]", '{"ODDBARE": {"ROE": NaN}}', '{"ODDBARE": {"ROE": 1}} x'),
    '{"ODDBARE": {"ROE": 1, "Note": "12", "ROE": 2,'
    ' "Gone": null, "On": true, "Big": 1e999}, "B": 7}',
    '{"ODDBARE": {"ROCE": "3", "caf\\u00e9": {"x": 1}, "": ""}, "ODDTEXT": "{\\"a\\": 1}"}',
    '{"ODDFLAT": {"ROE": 5}, "ODDFLAT": {"Market Cap": 123456789012345678901234567890}}',
    '{"ODDBARE": {}}',
]

PAGES = [
    "",
    """<TABLE><thead><tr><th></th><th>Mar&nbsp;2023</th></tr></thead><tr><td>Skipped<td>1</tr>
       <tbody><tr><th> Sales <b>+</b></th><td>10</td><td>--</td><td>3 &lt; 4</td></tr><tr></tr>
       <tr><td></td><td>9</td></tr></tbody><tbody><tr><td>Second</td><td>1</td></tr></tbody></TABLE>
       <table><tr><td>Outer</td><td><table><tr><td>Inner</td><td>2</td></tr></table></td></tr>""",
    """<li>Loose: 1</li><ul><li>A: 1<ol><li>B : 2 < 3 <!-- C: 3 --> x</li></ol><li>:</ul></p>
       <div class=METADATA>Debt: ₹ 1,200 Cr.<script>x = "<li>D: 4</li>"</script><br>:</div>
       <p><span class="value name">Self</span></p>
       <p><span class=number>N/A</span><i class=label>A""",
    """<div class=sidebox><section class="card"><h3 class=title>Rooms<b class=data> 5 Lac</b></h3>
       <h3 class=title></h3><h3 class=name>Later</h3></section></div><h3 class=title>Outside</h3>
       <p class=value>1200Cr.</p>""",
]

EDGE_CASE_ROWS = {
    "company_facts": FACTS,
    "daily_bars": DAILY_BARS,
    "intraday_bars": INTRADAY_BARS * 2,
    "ticks": TICKS * 2,
    "alerts": [(-n, NOON, body) for n, body in enumerate(ALERT_BODIES, start=1)] * 2,
    "snapshot_docs": [
        (-n, datetime(2024, 3, 6) + timedelta(days=n // 2), body)
        for n, body in enumerate(SNAPSHOT_BODIES, start=1)
    ],
    "company_pages": [
        *(
            (-n, f"ODDPAGE{n}", "url", 200, NOON, html)
            for n, html in enumerate(PAGES, start=1)
        ),
        (-10, "ODDPAGE2", "url", 200, NOON + timedelta(microseconds=1), None),
        (-11, "ODDPAGE3", "url", 200, NOON, "<ul><li>Older: 1"),
        (-12, "ODDFIXED", "url", None, NOON, None),
    ],
    "watchlist": [
        *((f"ODDPAGE{n}", None, None, None) for n in range(1, len(PAGES) + 1)),
        ("ODDFIXED", "ODDFLAT", False, 0),
        ("ODDFLAT", None, None, None),
        ("ODDSHUT", None, None, None),
        ("bse:odd.NS", None, True, None),
    ],
    "market_quotes": [
        (-1, "ODDYEARS.NS", NOON, nan, 25.0, inf, None),
        (-2, "ODDYEARS.NS", NOON, 1.0, 1.0, 1.0, 1.0),
    ],
    "broker_quotes": [
        (-1, "ODDTIE-EQ", NOON, None, nan, 10.4, 0.25),
        (-2, "ODDTIE-EQ", NOON, None, 1.0, 1.0, 1.0),
        (-3, "ODDTIE-EQ", NOON + timedelta(microseconds=1), None, 2.0, 2.0, 2.0),
        (-4, "ODDFIXED-EQ", NOON - timedelta(days=400), None, 4.0, 4.5, -1.0),
    ],
    # A ticker that has stopped trading wipes out the first desk on both the long and short side.
    "desk_scores": [
        *((-1, date(2024, 9, day), "ODDBARE", 0.01) for day in (2, 3, 4, 10)),
        *(
            (-2, date(2024, 9, 27), ticker, 0.0)
            for ticker in ("ODDYEARS.NS", "ODDSHUT.NS", "NOBODY")
        ),
        *(
            (-2, date(2024, 9, day), "ODDBAD.NS", score)
            for day, score in ((3, -0.0), (4, nan))
        ),
        (-3, date(2030, 1, 1), "ODDBARE", 1.0),
    ],
}
