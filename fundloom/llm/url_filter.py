"""Rule-based URL filtering, with a model as the fallback when no rule matches.

The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end of the URL, with A-Z
lowercased. The path runs from the host to ``?``, ``#`` or the end. Nothing else is normalised, so a
port stays part of its host.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.frames import bounded_sample, hash_uniform
from fundloom.llm.url_model import UrlModel, UrlTrainingConfig
from fundloom.llm.words import ascii_lower, chunks, sanitize_text
from fundloom.operators.keys import lookup_join
from fundloom.sources.tables import collect_if_small

ALLOW, BLOCK = "allow", "block"

# Inline up to this many rules in the query plan to avoid shuffles. Larger sets are joined on host.
MAX_INLINE_RULES = 100

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_BYTES_PER_BATCH = 1 << 17


def fit_url_model(
    labels_df: DataFrame, config: UrlTrainingConfig = UrlTrainingConfig()
) -> UrlModel:
    """Fit the model on a table of (url, verdict), downsampled to ``max_labelled`` rows if larger.

    Rows are deduplicated on host, path and verdict, so conflicting labels get equal weight. Verdicts
    other than allow and block are ignored. With no labels, every predicted probability is 0.5.
    """
    train_df = labels_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
    train_df = train_df.select(
        *extract_host_and_path("url"), (F.col("verdict") == BLOCK).alias("blocked")
    )
    train_df = train_df.distinct()
    sample_df = bounded_sample(
        train_df, train_df.count(), config.max_labelled, hash_uniform(*train_df.columns)
    )
    hosts, paths, is_blocked = sample_df.toArrow().columns
    return UrlModel.fit(
        hosts.to_pylist(), paths.to_pylist(), is_blocked.to_numpy(), config
    )


def classify_urls(
    pages: DataFrame, rules_df: DataFrame, model: UrlModel, max_probability: float = 0.5
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and the model's ``block_probability`` for each row.

    ``rules_df`` has host, path and verdict. A rule matches its host and all subdomains when its path,
    which may be null, is a prefix of the URL's path. The ``rule`` with the longest combined host and
    path takes precedence; ties go to the longer host, then to block. If no rule matches, a page is
    blocked only when its probability exceeds ``max_probability``.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """

    def predict_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type))
        slices = chunks(urls, _URL_BYTES_PER_BATCH)
        batches = (
            (hosts[rows].to_pylist(), paths[rows].to_pylist()) for rows in slices
        )
        return pa.concat_arrays(
            [pa.array(model.block_probability(*batch)) for batch in batches]
        )

    urls_df = _with_best_matching_rule(
        pages.select("page_id", *extract_host_and_path("url")), rules_df
    )
    scored_df = urls_df.withColumn(
        "chance", F.arrow_udf(predict_probability, "double")("host", "path")
    )
    model_verdict = F.when(F.col("chance") > max_probability, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        *("page_id", "host", "path", "best.rule"),
        F.coalesce("best.verdict", model_verdict).alias("verdict"),
        F.col("chance").alias("block_probability"),
    )


def extract_host_and_path(url: str) -> tuple[Column, Column]:
    """Extract the lowercased host and the path from a URL column."""
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _with_best_matching_rule(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    rules_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
        "verdict",
    )
    inline_rules = collect_if_small(
        rules_df.withColumn("rule", F.concat(*rules_df)), "rule", MAX_INLINE_RULES
    )
    if inline_rules:
        dotted_host = F.concat(F.lit("."), "host")
        matches = (
            F.when(
                dotted_host.endswith(f".{domain}") & F.col("path").startswith(prefix),
                _rule_precedence_struct(F.lit(domain), F.lit(prefix), F.lit(verdict)),
            )
            for domain, prefix, verdict, _ in inline_rules
        )
        return urls_df.withColumn("best", F.array_max(F.array(*matches)))

    def domain_depth(host_col: str) -> Column:
        return F.size(F.split(host_col, r"\."))

    max_depth = rules_df.agg(F.max(domain_depth("domain"))).first()[0] or 1
    depths = F.explode(
        F.sequence(F.lit(1), F.least(domain_depth("host"), F.lit(max_depth)))
    )
    domains_df = urls_df.select("host", "path").distinct().withColumn("depth", depths)
    domains_df = domains_df.withColumn(
        "domain", F.expr("substring_index(host, '.', -depth)")
    )
    matches = lookup_join(domains_df, rules_df.distinct(), ["domain"]).filter(
        "startswith(path, prefix)"
    )
    best_rule = F.max(
        _rule_precedence_struct(F.col("domain"), F.col("prefix"), F.col("verdict"))
    ).alias("best")
    return lookup_join(
        urls_df, matches.groupBy("host", "path").agg(best_rule), ["host", "path"]
    )


def _rule_precedence_struct(domain: Column, prefix: Column, verdict: Column) -> Column:
    """Build a struct that sorts by rule precedence, so the maximum is the rule to apply."""
    rule = F.concat(domain, prefix)
    lengths = F.length(rule).alias("length"), F.length(domain).alias("host_length")
    return F.struct(*lengths, verdict.alias("verdict"), rule.alias("rule"))
