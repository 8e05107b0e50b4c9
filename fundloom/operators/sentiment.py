"""Article sentiment scoring and aggregation by day, keyword and media outlet.

All aggregations use map-side partial aggregation, so skew towards a fund with most of the news
costs no more than scanning that fund's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start, to_utc_date
from fundloom.functions.text import article_text, has_content
from fundloom.models.scorers import CLASSES, SentimentModel
from fundloom.operators.keys import first_per_key

BLANK_TEXT_SCORES = {"positive": 0, "negative": 0, "neutral": 1}


def net_score() -> Column:
    """Return an article's positive probability minus its negative probability."""
    return F.expr("finbert_positive - finbert_negative")


def with_sentiment(
    articles: DataFrame, model: SentimentModel, text: Column | None = None
) -> DataFrame:
    """Add three class probabilities and ``finbert_label``, scoring ``title`` and ``desc`` by default.

    Blank text is scored as neutral and is not passed to the model. The label compares positive
    with negative and ignores neutral, so it is not the argmax class.
    """
    if sorted(model.class_order) != list(CLASSES):
        raise ValueError(
            f"a model must score the classes {CLASSES}, not {model.class_order}"
        )
    text = article_text() if text is None else text
    logits = model.with_logits(articles, F.when(has_content(text), text), "_logits")

    # Numerically stable softmax: subtract the max logit to avoid overflow.
    exp_logits = {
        f"_{name}": F.expr(
            f"nvl2(_logits, exp(_logits[{index}] - _top), {BLANK_TEXT_SCORES[name]})"
        )
        for index, name in enumerate(model.class_order)
    }
    probabilities = {
        f"finbert_{name}": F.expr(f"_{name} / ({' + '.join(exp_logits)})")
        for name in BLANK_TEXT_SCORES
    }
    return (
        logits.withColumn("_top", F.array_max("_logits"))
        .withColumns(exp_logits)
        .withColumns(probabilities)
        .withColumn("finbert_label", F.signum(net_score()).cast("bigint"))
        .drop("_logits", "_top", *exp_logits)
    )


def daily_totals(
    scored: DataFrame, by: Sequence[str] = (), further: Sequence[Column] = ()
) -> DataFrame:
    """Sum the scores per ticker and UTC publication date, excluding articles with a null date.

    ``n_articles`` counts only articles with a title, although untitled ones contribute to the sums.
    ``by`` adds grouping columns, and ``further`` adds aggregate expressions.
    """
    return _group_by_ticker_and_day(scored, *by).agg(
        F.sum("finbert_positive").alias("finbert_pos_sum"),
        F.sum("finbert_negative").alias("finbert_neg_sum"),
        F.sum("finbert_neutral").alias("finbert_neu_sum"),
        F.sum("finbert_label").alias("finbert_label_sum"),
        F.count_if(F.col("title") != "").alias("n_articles"),
        *further,
    )


def category_totals(scored: DataFrame) -> DataFrame:
    """Return ``daily_totals`` per ``category``, with the keyword found in the most articles."""
    key_cols = ["ticker", "category", "date"]
    terms = scored.withColumn("top_term", F.explode("relevant_keywords"))
    term_counts = _group_by_ticker_and_day(terms, "category", "top_term").count()
    top_terms = first_per_key(
        term_counts, key_cols, [F.desc("count"), "top_term"]
    ).drop("count")
    return daily_totals(scored, by=["category"]).join(top_terms, key_cols)


def aggregate_daily_sentiment(scored: DataFrame) -> DataFrame:
    """Aggregate dated articles per ticker and UTC day into metrics that are additive across days."""
    return _group_by_ticker_and_day(scored).agg(
        F.count("*").alias("n_news"),
        F.count_if(F.col("finbert_label") < 0).alias("n_negative"),
        F.sum("finbert_label").alias("label_sum"),
        F.sum(net_score()).alias("net_sum"),
    )


def trailing_sentiment(
    scored: DataFrame, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Compute rolling article counts and mean sentiment for each ticker and day with news."""
    window = Window.partitionBy("ticker").orderBy(F.unix_date("date"))

    def rolling_sum(col_name: str, n_days: int) -> Column:
        return F.sum(col_name).over(window.rangeBetween(1 - n_days, 0))

    return aggregate_daily_sentiment(scored).select(
        "ticker",
        "date",
        *(rolling_sum("n_news", n).alias(f"n_{n}d") for n in (short_days, long_days)),
        *(
            (rolling_sum("net_sum", n) / rolling_sum("n_news", n)).alias(f"net_{n}d")
            for n in (short_days, long_days)
        ),
        (rolling_sum("n_negative", long_days) / rolling_sum("n_news", long_days)).alias(
            f"negative_share_{long_days}d"
        ),
    )


def sentiment_by_keyword(tagged_articles: DataFrame) -> DataFrame:
    """Aggregate article count and sentiment per month and keyword, ranked by article count.

    Each window partition has one row per keyword, so its size is bounded by the lexicon.
    """
    monthly_stats = (
        tagged_articles.filter(F.col("date").isNotNull())
        .withColumn("keyword", F.explode("relevant_keywords"))
        .groupBy(month_start(to_utc_date("date")).alias("month"), "keyword")
        .agg(
            F.count("*").alias("n_news"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.sum("finbert_label").alias("label_sum"),
            F.avg(net_score()).alias("net_sentiment"),
        )
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("n_news"))
    return monthly_stats.withColumn("month_rank", F.rank().over(rank_window))


def sentiment_by_outlet(scored: DataFrame) -> DataFrame:
    """Roll up article count and sentiment by outlet and ticker, with the level in ``grain``."""
    grouping_id = F.grouping_id()
    grain = (
        F.when(grouping_id == 0, "media_ticker")
        .when(grouping_id == 1, "media")
        .otherwise("all")
    )
    totals = scored.rollup("media", "ticker").agg(
        F.count("*").alias("n_news"),
        F.count_if(F.col("finbert_label") > 0).alias("n_positive"),
        F.count_if(F.col("finbert_label") < 0).alias("n_negative"),
        F.count_distinct("link").alias("n_links"),
        F.avg(net_score()).alias("net_sentiment"),
        grain.alias("grain"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Build confusion matrices of the annotated ``label`` against the label rule and the argmax."""
    argmax_label = F.expr(
        "CASE WHEN finbert_positive > greatest(finbert_negative, finbert_neutral) THEN 1L "
        "WHEN finbert_negative > greatest(finbert_positive, finbert_neutral) THEN -1L ELSE 0L END"
    )
    predictions = {"label_rule": F.col("finbert_label"), "most_probable": argmax_label}
    confusion_matrix = (
        scored.withColumns(predictions)
        .unpivot("label", list(predictions), "decision", "predicted")
        .groupBy("decision", "label", "predicted")
        .agg(F.count("*").alias("n_headlines"))
    )
    count = F.col("n_headlines")
    return confusion_matrix.withColumns(
        {
            f"share_of_{axis}": count
            / F.sum(count).over(Window.partitionBy("decision", axis))
            for axis in ("label", "predicted")
        }
    )


def _group_by_ticker_and_day(scored: DataFrame, *extra_cols: str) -> GroupedData:
    dated_articles = scored.filter(F.col("date").isNotNull())
    return dated_articles.groupBy(
        "ticker", *extra_cols, to_utc_date("date").alias("date")
    )
