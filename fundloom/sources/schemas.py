"""Explicit schemas for the input tables and stored outputs. Schemas are never inferred."""

BAR_KEY = ("ticker", "date")
FEED_VALUES = ("open", "high", "low", "close", "volume")
BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
BAR_COLUMNS = ("date", "ticker", *BAR_VALUES)
RETURN_COLUMNS = ("ret_1d", "log_ret_1d", "ret_fwd_1d", "ret_fwd_5d", "vol_20d")
PROCESSED_COLUMNS = (*BAR_COLUMNS, *RETURN_COLUMNS)

ARTICLE_KEY = ("ticker", "link")
ARTICLE_COLUMNS = (
    "title",
    "media",
    "date",
    "desc",
    "link",
    "ticker",
    "query",
    "query_type",
)
NEWS_COLUMNS = (*ARTICLE_COLUMNS, "relevant_keywords")
SCORE_COLUMNS = (
    "finbert_positive",
    "finbert_negative",
    "finbert_neutral",
    "finbert_label",
)

BAR_SCHEMA = (
    "date date, ticker string, open double, high double, low double, close double, "
    "adj_close double, volume double"
)
NEWS_SCHEMA = (
    "title string, media string, date timestamp, desc string, link string, ticker string, "
    "query string, query_type string, relevant_keywords array<string>"
)

INPUT_SCHEMAS = {
    "fund_universe": "ticker string, start_date string, end_date string",
    "price_files": "file_id bigint, file_name string, content string",
    "daily_bars": BAR_SCHEMA,
    "bar_feed": (
        "bar_id bigint, date date, ticker string, open double, high double, low double, "
        "close double, volume double, fetched_at timestamp"
    ),
    "search_phrases": "ticker string, query_pos int, query string, query_type string",
    "keyword_lexicon": "ticker string, category string, term string",
    "news_responses": "response_id bigint, query string, fetched_at timestamp, body string",
    "news_hits": (
        "hit_id bigint, ticker string, query string, query_type string, query_pos int, "
        "result_pos int, title string, description string, media string, link string, "
        "published_at string, fetched_at timestamp"
    ),
    "news_archive": (
        "article_id bigint, source string, title string, description string, link string, "
        "published_at string, lang string"
    ),
    "labeled_headlines": (
        "headline_id bigint, published_on date, title string, description string, label bigint"
    ),
    "model_weights": "token string, w_negative double, w_neutral double, w_positive double",
}
