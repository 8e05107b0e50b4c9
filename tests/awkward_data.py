"""Generators for small input tables with a high rate of edge cases.

All data is synthetic, including the corrupted files and responses. Values are drawn from small
pools so that ties, duplicates and collisions are frequent.
"""

import json
import math
from random import Random

from fundloom.sources.schemas import BAR_VALUES, FEED_VALUES
from tests.support import date_at, timestamp_at

TICKERS = ("ZORVA", "UZORVA", "zorva", "A B", "Ünï", "Ｗ", "😀", "FLAT")
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
WORDS = (
    "up",
    "down",
    "flat",
    "UP",
    "flagship",
    "Énergie",
    "ZORVA ETF",
    "uzorva etf",
    "K&V",
    "aaa",
)
TERMS = ("up", "UP", "up", "lag", "", "ÉNERGIE", "k&v", "up down", "etf z", "😀", "\\")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\u00a0\t\u2003",
    "N/A",
    "nan",
    "null",
    ' "quoted", \\ and\r\nbroken\n',
    "\\",
    '"',
    "up\rdown",
    "😀",
    "ZORVA",
    "ETF ZORVA ETF",
    "up " * 127 + "down down boom",
    "boom " * 140,
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "3 hours ago",
    "2024-02-30T10:00:00Z",
    "2024",
    "1970-01-01T00:00:00Z",
)
TIME_FORMATS = (
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.000001Z",
    "%Y-%m-%dT%H:%M:%S-06:00",
    "%Y-%m-%dT%H:%M+0530",
    "%Y-%m-%d",
)
LINKS = (None, "", "a", "A", "a ", *(f"https://example.com/{i}" for i in range(150)))
SOURCES = (
    None,
    "Bare",
    "{half",
    {"id": 1},
    {"name": "Wire"},
    {"id": None, "name": "É, & Co"},
)
QUERIES = ("ZORVA ETF", "UZORVA ETF", "K&V", "aa", "", "A B ETF", "énergie")

# Day offsets for news timestamps. The range spans the 2024/2025 year boundary.
NEWS_DAYS = range(345, 385)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "fund_universe": [
            ("ZORVA", None, None),
            ("UZORVA", "2024-12-20", "2025-01-05"),
            ("zorva", "2025-01-05", "2024-12-20"),
            ("A B", "2010-01-01", None),
            ("😀", None, "2025-01-10"),
            ("Ünï", "", None),
            ("Ｗ", "2024-1-5", None),
            ("FLAT", None, "2024-02-30"),
        ],
        "search_phrases": [
            (ticker, position, query, "etf")
            for ticker in ("ZORVA", "UZORVA", "zorva", "😀", "OUTSIDE")
            for position, query in enumerate(rng.sample(QUERIES, 4))
        ],
        "keyword_lexicon": [
            (rng.choice((None, *TICKERS)), rng.choice(("company", "positive")), term)
            for term in TERMS
        ],
        "model_weights": [
            ("up", -0.5, 0.0, 0.5),
            ("down", 0.5, 0.0, -0.5),
            ("flat", 0.0, 1.0, 0.0),
            ("etf", 0.25, -0.25, 0.25),
            ("nergie", 0.125, 0.0, 0.0),
            ("boom", 8.0, -8.0, 7.984375),
        ],
        "price_files": [
            (file_id, f"{file_id}.csv", _random_price_file(rng, file_id))
            for file_id in range(60)
        ],
        "daily_bars": _generate_daily_bars(rng) + _generate_long_series(),
        "bar_feed": _with_duplicates(
            rng, [_random_bar_delivery(rng, bar_id) for bar_id in range(900)]
        ),
        "news_responses": _with_duplicates(
            rng, [_random_response(rng, response_id) for response_id in range(120)]
        ),
        "news_hits": _with_duplicates(
            rng, [_random_hit(rng, hit_id) for hit_id in range(900)]
        ),
        "news_archive": [
            _random_archived_article(rng, article_id) for article_id in range(600)
        ],
        "labeled_headlines": [
            (
                headline_id,
                rng.choice((None, date_at(1), date_at(365), date_at(366))),
                _random_text(rng),
                _random_text(rng),
                rng.choice((None, -1, 0, 1, 7)),
            )
            for headline_id in range(200)
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: Random, probability: float, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_daily_bars(rng: Random) -> list[dict]:
    rows = [
        {"ticker": "ONE", "date": date_at(360), "adj_close": 1.0},
        {"ticker": "NONE", "date": date_at(3)},
    ]
    for ticker, edge_case_rate in zip(TICKERS, (0, 0.003, 0.01, 0.02, 0.3, 0, 0, 0)):
        price = 10.1
        for day in range(rng.randrange(100), rng.randrange(370, 390)):
            if date_at(day).weekday() > 4 or rng.random() < 0.02:
                continue
            if ticker != "FLAT" and not 150 < day < 200:
                price = round(
                    price * _maybe_edge_case(rng, 0.01, (0.4, 2.5), rng.gauss(1, 0.02)),
                    2,
                )
            defaults = {name: price + rng.choice((0, 0, 0.1)) for name in BAR_VALUES}
            defaults.update(
                adj_close=price,
                volume=0.1 if day < 200 else rng.choice((0.0, 3e9, 7.0)),
            )
            bar = {
                name: _maybe_edge_case(
                    rng, edge_case_rate, EDGE_CASE_NUMBERS, defaults[name]
                )
                for name in BAR_VALUES
            }
            rows.append(
                {
                    "ticker": ticker,
                    "date": date_at(day),
                    **_maybe_edge_case(rng, edge_case_rate, [{}], bar),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_long_series() -> list[dict]:
    """Generate over a year of oscillating prices for one fund, with flat periods and some nulls."""
    prices = (
        None if day % 97 == 96 else 20.0 + min(abs(day % 70 - 35), 25)
        for day in range(380)
    )
    return [
        {"ticker": "LONG", "date": date_at(day), "adj_close": price}
        for day, price in enumerate(prices)
    ]


def _random_bar_delivery(rng: Random, bar_id: int) -> dict:
    date = _maybe_edge_case(
        rng,
        0.3,
        (None, date_at(120), date_at(360), date_at(361)),
        date_at(rng.randrange(355, 425)),
    )
    return {
        "bar_id": bar_id,
        "ticker": rng.choice(
            (None, "NEW", "ZORVA", "ZORVA", "UZORVA", "A B", "Ünï", "😀")
        ),
        "date": date,
        "fetched_at": timestamp_at(24 * 430 + rng.randrange(12)),
        **{
            name: _maybe_edge_case(rng, 0.06, EDGE_CASE_NUMBERS, 10.0)
            for name in FEED_VALUES
        },
        "close": _maybe_edge_case(
            rng, 0.04, EDGE_CASE_NUMBERS, rng.choice((10.0, 10.3, 9.7, 12.0))
        ),
    }


def _random_price_file(rng: Random, file_id: int) -> str | None:
    fields = ["Open", "HIGH", "low", "Close", "Volume"]
    fields += rng.sample(["Adj Close", "Fair.Value", "Date"], rng.randrange(3))
    columns = [
        (field, f"T{file_id // 3}{suffix}") for field in fields for suffix in "ab"
    ]
    rng.shuffle(columns)
    columns = _maybe_edge_case(
        rng, 0.2, (columns[1:], columns + columns[:1], columns[:3]), columns
    )
    lines = [
        ["Price", *(field for field, _ in columns)],
        ["Ticker", *(ticker for _, ticker in columns)],
    ]
    if rng.random() < 0.5:
        lines.append([rng.choice(("Date", "", "2023-12-31")), *[""] * len(columns)])
    start_day = file_id % 3 * _maybe_edge_case(rng, 0.1, [10], 15)
    for offset in rng.sample(range(15), 15):
        cells = [
            _maybe_edge_case(rng, 0.03, ("", "NaN", "0", "-1", "1e2", ".5"), None)
            for _ in columns
        ]
        cells = [
            f"{rng.uniform(9, 11):.2f}" if cell is None else cell for cell in cells
        ]
        lines.append(
            [
                str(date_at(start_day + offset)),
                *_maybe_edge_case(rng, 0.1, [[""] * len(columns)], cells),
            ]
        )
    text = rng.choice(("\n", "\r\n", "\n\n")).join(",".join(line) for line in lines)
    last_line = ",".join(lines[-1])
    corrupted_variants = (
        None,
        "",
        text[: rng.randrange(len(text))],
        text[: rng.randrange(200)],
        text + " ",
        text + "x",
        text.replace("-0", "-", 1),
        text.partition("\n")[2],
        f"{text}\n{last_line}",
    )
    return _maybe_edge_case(rng, 0.4, corrupted_variants, text)


def _random_text(rng: Random) -> str | None:
    return _maybe_edge_case(
        rng, 0.3, EDGE_CASE_TEXTS, " ".join(rng.choices(WORDS, k=rng.randrange(1, 5)))
    )


def _random_news_timestamp(rng: Random):
    return timestamp_at(
        24 * rng.choice(NEWS_DAYS) + rng.choice((0, 6, 12, 21, 21 + 1 / 3600))
    )


def _random_published_at(rng: Random) -> str | None:
    timestamp = _maybe_edge_case(
        rng, 0.15, [timestamp_at(24 * 365)], _random_news_timestamp(rng)
    )
    return _maybe_edge_case(
        rng, 0.1, EDGE_CASE_TIMESTAMPS, timestamp.strftime(rng.choice(TIME_FORMATS))
    )


def _random_response(rng: Random, response_id: int) -> tuple:
    def random_article():
        fields = {
            "source": rng.choice((*SOURCES, '{"name": "only text"}')),
            "title": _random_text(rng),
            "description": _random_text(rng),
            "url": rng.choice(LINKS[:40]),
            "publishedAt": _random_published_at(rng),
            "Title": "not the title",
        }
        article = dict(rng.sample(list(fields.items()), rng.choice((4, 6, 6))))
        return _maybe_edge_case(
            rng, 0.1, (None, 5, "text", [article], json.dumps(article)), article
        )

    articles = [random_article() for _ in range(rng.randrange(8))]
    body = {
        "articles": _maybe_edge_case(
            rng, 0.1, (None, {"title": "x"}, json.dumps(articles)), articles
        ),
        "status": _maybe_edge_case(rng, 0.15, (None, "OK", "error"), "ok"),
        "message": rng.choice((None, "", "slow down")),
    }
    text = json.dumps(
        body, indent=rng.choice((None, 1)), ensure_ascii=rng.random() < 0.5
    )
    corrupted_variants = (
        None,
        "",
        "{}",
        "null",
        "<html>",
        text[:-1],
        text + "x",
        text + text,
        f"[{text}]",
    )
    text = _maybe_edge_case(rng, 0.2, corrupted_variants, text)
    return response_id, rng.choice(QUERIES), _random_news_timestamp(rng), text


def _random_hit(rng: Random, hit_id: int) -> dict:
    ticker = _maybe_edge_case(
        rng, 0.4, ["ZORVA"], rng.choice((*TICKERS, "ONE", "NO BARS"))
    )
    return {
        "hit_id": hit_id,
        "ticker": ticker,
        "query": rng.choice(QUERIES),
        "query_type": "etf",
        "query_pos": rng.randrange(2),
        "result_pos": rng.randrange(2),
        "title": _random_text(rng),
        "description": _random_text(rng),
        "media": rng.choice((None, "", "Wire", "wire")),
        "link": _maybe_edge_case(
            rng, 0.4, LINKS[:60], f"{ticker}/{rng.randrange(200)}"
        ),
        "published_at": _random_published_at(rng),
        "fetched_at": _maybe_edge_case(
            rng, 0.3, [timestamp_at(24 * 366)], _random_news_timestamp(rng)
        ),
    }


def _random_archived_article(rng: Random, article_id: int) -> tuple:
    source = rng.choice(SOURCES)
    source = json.dumps(source) if isinstance(source, dict) else source
    language = _maybe_edge_case(rng, 0.1, (None, "EN", "de"), "en")
    article = (
        _random_text(rng),
        _random_text(rng),
        rng.choice(LINKS),
        _random_published_at(rng),
    )
    return article_id, source, *article, language
