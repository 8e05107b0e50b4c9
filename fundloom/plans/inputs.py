"""Input DataFrames shared by multiple jobs and reports."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundloom.defaults import RUN_DATE
from fundloom.functions.dates import as_day
from fundloom.functions.text import article_text
from fundloom.models.scorers import SentimentModel, WordWeightModel
from fundloom.operators.bars import clean_bars
from fundloom.operators.features import compute_selected_features
from fundloom.operators.keys import first_per_key
from fundloom.operators.keywords import build_keyword_matcher, with_keywords
from fundloom.operators.news import expand_requests, deduplicate_hits, hits_to_articles
from fundloom.operators.panel import build_price_news_panel
from fundloom.operators.phrases import PhraseMatcher
from fundloom.operators.returns import processed_prices
from fundloom.operators.rolling import FeatureSet
from fundloom.operators.sentiment import with_sentiment
from fundloom.operators.universe import get_valid_funds
from fundloom.sources.tables import read_table, repartition_small_scan
from fundloom.sources.wide_csv import validate_files


@dataclass(frozen=True)
class InputTables:
    """Accessors for the tables in a data directory and common datasets derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def price_files(self) -> DataFrame:
        """Return the parsed and validated wide-format price files."""
        return validate_files(
            repartition_small_scan(self.table("price_files"), "file_id")
        )

    def bars(self) -> DataFrame:
        """Return the cleaned daily bars."""
        return clean_bars(self.table("daily_bars"))

    def histories(self) -> DataFrame:
        """Return the raw daily bars, repartitioning small scans for expensive per-ticker work."""
        return repartition_small_scan(self.table("daily_bars"), "ticker")

    def prices(self) -> DataFrame:
        """Return the daily bars with their returns."""
        return processed_prices(self.histories())

    def features(self, *feature_sets: FeatureSet) -> DataFrame:
        """Return the daily bars with their log return and the given feature sets."""
        return compute_selected_features(self.histories(), *feature_sets)

    def requests(self, run_date: dt.date | str = RUN_DATE) -> DataFrame:
        """Return the search requests for all valid funds in the universe."""
        funds = get_valid_funds(self.table("fund_universe"))
        return expand_requests(funds, self.table("search_phrases"), as_day(run_date))

    def responses(self) -> DataFrame:
        """Return the raw search responses, including duplicate deliveries."""
        return repartition_small_scan(self.table("news_responses"))

    def distinct_responses(self) -> DataFrame:
        """Return the raw search responses, deduplicated by ``response_id``."""
        return first_per_key(
            self.table("news_responses"), ["response_id"], ["fetched_at"]
        )

    def keywords(self) -> PhraseMatcher:
        """Build the matcher for the keyword lexicon."""
        return build_keyword_matcher(self.table("keyword_lexicon"))

    def tagged_hits(self, *columns: str) -> DataFrame:
        """Return distinct hits with ``columns`` and keywords, pruning unused text before the dedup."""
        hits = hits_to_articles(repartition_small_scan(self.table("news_hits")))
        tagged = with_keywords(hits, self.keywords())
        return tagged.select("hit_id", *columns, "relevant_keywords").distinct()

    def word_model(self) -> WordWeightModel:
        """Return the default sentiment model."""
        return WordWeightModel(self.table("model_weights"))

    def scored_articles(
        self, model: SentimentModel | None = None, null_text: str = ""
    ) -> DataFrame:
        """Return the first hit per ticker and link, with sentiment scores."""
        articles = deduplicate_hits(self.table("news_hits"))
        text = article_text(null_text=null_text)
        return with_sentiment(articles, model or self.word_model(), text)

    def panel(self) -> DataFrame:
        """Return each bar's features and labels, joined with its news sentiment."""
        return build_price_news_panel(self.table("daily_bars"), self.scored_articles())
