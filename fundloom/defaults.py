"""Default fund universe, search phrases, keyword lexicon and job dates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundloom.sources.schemas import INPUT_SCHEMAS
from fundloom.sources.tables import create_local_table

# History start date for funds that do not specify one.
START_DATE = dt.date(2010, 1, 1)

# End date for open-ended news searches. It is fixed to keep results reproducible; the CLI passes
# today's date instead.
RUN_DATE = dt.date(2025, 3, 31)

# Default fund universe.
TICKERS = ("QQQ", "SPXL", "TLT", "TQQQ")

# News search phrases per fund, highest priority first.
SEARCH_PHRASES = {
    "QQQ": ("QQQ ETF", "Invesco QQQ ETF", "Nasdaq 100 ETF"),
    "TQQQ": ("TQQQ ETF", "ProShares UltraPro QQQ", "3x Nasdaq 100 ETF"),
    "SPXL": ("SPXL ETF", "Direxion Daily S&P 500 Bull 3X Shares", "3x S&P 500 ETF"),
    "TLT": (
        "TLT ETF",
        "iShares 20+ Year Treasury Bond ETF",
        "long duration Treasury bond ETF",
    ),
}

# Keywords for tagging articles, by category and fund: top holdings, themes and sentiment words.
LEXICON = {
    "company": {
        "QQQ": (
            "Apple",
            "Microsoft",
            "Amazon",
            "Nvidia",
            "Meta Platforms",
            "Alphabet",
            "Tesla",
        ),
        "TQQQ": (
            "Apple",
            "Microsoft",
            "Amazon",
            "Nvidia",
            "Meta Platforms",
            "Alphabet",
            "Tesla",
        ),
        "SPXL": (
            "Apple",
            "Microsoft",
            "Amazon",
            "Nvidia",
            "Alphabet",
            "Berkshire Hathaway",
            "JPMorgan Chase",
        ),
        "TLT": (
            "U.S. Treasuries",
            "US Treasuries",
            "Treasury bonds",
            "Federal Reserve",
            "Fed",
        ),
    },
    "industry": {
        "QQQ": (
            "Nasdaq 100",
            "technology sector",
            "big tech",
            "semiconductor stocks",
            "growth stocks",
        ),
        "TQQQ": (
            "Nasdaq 100",
            "technology sector",
            "big tech",
            "leveraged ETFs",
            "3x ETFs",
        ),
        "SPXL": (
            "S&P 500",
            "US stock market",
            "US equities",
            "bull market",
            "stock market rally",
        ),
        "TLT": (
            "long-term Treasury yields",
            "bond market",
            "interest rates",
            "yield curve",
            "rate hikes",
            "rate cuts",
            "inflation expectations",
        ),
    },
    "positive": {
        None: ("rally", "gain", "beat", "surge", "strong", "growth", "record")
    },
    "negative": {None: ("drop", "fall", "miss", "weak", "loss", "slump", "downgrade")},
}


def build_default_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the three configuration tables for the default funds, keyed by table name."""
    rows_by_table = {
        "fund_universe": [(ticker, START_DATE.isoformat(), None) for ticker in TICKERS],
        "search_phrases": [
            (ticker, position, phrase, "etf")
            for ticker, phrases in SEARCH_PHRASES.items()
            for position, phrase in enumerate(phrases)
        ],
        "keyword_lexicon": [
            (ticker, category, term)
            for category, terms_by_ticker in LEXICON.items()
            for ticker, terms in terms_by_ticker.items()
            for term in terms
        ],
    }
    return {
        name: create_local_table(spark, rows, INPUT_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
