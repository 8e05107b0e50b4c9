"""Parse raw responses from the news search service: ``response_id, query, fetched_at, body``.

Parsing is row-wise, works on both batch and streaming input, and never fails on a malformed body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import parse_instant
from fundloom.functions.text import parse_json_object

BODY_SCHEMA = "status string, message string"
ARTICLE_SCHEMA = (
    "source variant, title string, description string, url string, publishedAt string"
)

UNUSABLE_OUTCOMES = ("failed", "unreadable", "error")

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the body into ``outcome``, ``message`` and, if the outcome is ``ok``, ``articles``.

    The other outcomes are ``failed`` (null body), ``unreadable`` (not a single JSON object),
    ``error`` (a status other than ok) and ``empty`` (a missing or empty article list).
    """
    parsed_df = _with_parsed_body(responses)
    outcome = (
        F.when(F.col("body").isNull(), "failed")
        .when(F.col("parsed").isNull(), "unreadable")
        .when(~F.col("parsed.status").eqNullSafe("ok"), "error")
        .when(F.array_size("parsed.articles") > 0, "ok")
        .otherwise("empty")
    )
    result = F.struct(
        outcome.alias("outcome"),
        "parsed.message",
        F.when(outcome == "ok", F.col("parsed.articles")).alias("articles"),
    )
    # The inline generator blocks predicate pushdown on the outcome, which would parse twice.
    return parsed_df.select(
        "response_id", "query", "fetched_at", F.inline(F.array(result))
    )


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct responses whose request should be retried, with the service's message."""
    return (
        parsed_df.filter(F.col("outcome").isin(*UNUSABLE_OUTCOMES))
        .drop("articles")
        .distinct()
    )


def explode_response_articles(parsed_df: DataFrame, outer: bool = False) -> DataFrame:
    """Return one typed row per article, with its zero-based position in the response.

    With ``outer``, a response without articles keeps one row, and every row includes ``outcome``
    and ``message``.
    """
    explode, extra_cols = (
        (F.posexplode_outer, ["outcome", "message"]) if outer else (F.posexplode, [])
    )

    def get_field(path: str) -> Column:
        return F.try_variant_get("article", f"$.{path}", "string")

    source_is_object = F.try_variant_get(
        "article", "$.source", "map<string, variant>"
    ).isNotNull()
    exploded_df = parsed_df.select(
        "response_id",
        "query",
        "fetched_at",
        explode("articles").alias("result_pos", "article"),
        *extra_cols,
    )
    return exploded_df.select(
        "response_id",
        "result_pos",
        "query",
        get_field("title").alias("title"),
        F.when(source_is_object, get_field("source.name"))
        .otherwise(get_field("source"))
        .alias("media"),
        get_field("publishedAt").alias("date"),
        get_field("description").alias("desc"),
        get_field("url").alias("link"),
        "fetched_at",
        *extra_cols,
    ).withColumn("date", parse_instant("date"))


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add a ``parsed`` column, with articles as variants because article and source types vary.

    A variant cannot hold an object with duplicate keys. The few bodies that yield no article list
    are therefore reparsed article by article, keeping the last value of each duplicate key.
    """

    def to_variant(article: Column, masked_article: Column) -> Column:
        fields = F.from_json(
            F.when(masked_article.startswith("{"), article), ARTICLE_SCHEMA
        )
        return F.parse_json(F.to_json(fields))

    first_pass_df = responses.withColumn(
        "parsed", parse_json_object("body", f"{BODY_SCHEMA}, articles variant")
    )
    articles = F.try_variant_get("parsed.articles", "$", "array<variant>")
    fallback = parse_json_object("body", f"{BODY_SCHEMA}, articles string")
    # As text, an object and a string containing its JSON look alike. Blank all strings to tell.
    masked_json = F.regexp_replace(fallback["articles"], _JSON_STRING_PATTERN, '""')
    element_arrays = (
        F.from_json(text, "array<string>")
        for text in (fallback["articles"], masked_json)
    )
    fallback_articles = F.zip_with(*element_arrays, to_variant)
    parsed = F.when(
        F.isnull("parsed.articles"), fallback.withField("articles", fallback_articles)
    )
    return first_pass_df.withColumn(
        "parsed", parsed.otherwise(F.col("parsed").withField("articles", articles))
    )
