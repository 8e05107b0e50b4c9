"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, a running total of expected copies assigns each document an interval. The intervals
are shifted by one random offset per source, and a document is emitted once for every integer in its
interval. Documents are sorted by size, so the sampled word count differs from the target by less
than the length of the source's longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.columns import unique_column_name
from fundloom.llm.frames import hash_uniform, with_running_total
from fundloom.llm.words import WORD_PATTERN
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.sources.files import materialize

# Decimal sums are exact, so they do not depend on how a source is partitioned.
_DECIMAL_TYPE = "decimal(16, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and word budget for a mixture.

    ``weights`` maps source names to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The budget is ``total_share`` times
    the corpus word count, split by weight. Each source is capped at ``max_epochs`` times its own
    word count, and any shortfall is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, copies and source for each document.

    Sizes are word counts, and a null text has size 0. Long texts are never truncated: a document is
    sampled whole or not at all. Null is treated as a separate source, and a source with no words
    contributes nothing. Rows are deduplicated deterministically by doc_id, including null ids. Ties
    in size are broken by a hash of the id. Other columns are ignored, and empty input gives empty
    output.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("digest")
    )
    doc_sizes = materialize(
        first_per_key(doc_sizes, ["doc_id"], ["source", "digest"]), "sizes"
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(_with_weights(sources, config.weights), config)

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _DECIMAL_TYPE
    )
    order_by = ["size", F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    docs_with_targets = lookup_join(doc_sizes.drop("digest"), targets, ["source"])
    cumulative_df = with_running_total(
        docs_with_targets, "reach", expected_copies, ["source"], order_by
    )
    offset = F.floor(hash_uniform("source", F.lit(config.seed)), F.lit(12)).cast(
        _DECIMAL_TYPE
    )
    interval_end = F.col("reach").cast("decimal(32, 12)") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - expected_copies)).cast(
        "long"
    )
    sampled_words = (copies * F.col("size")).alias("taken")
    return cumulative_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each document as ``plan_mixture`` specifies, keeping all its columns and its id."""
    copies_col = unique_column_name(docs, "copies")
    join_key = unique_column_name(docs, "planned_id")
    # Struct equality is null-safe, so the window and the join can share one shuffle.
    id_struct = F.struct("doc_id")
    plan = plan_mixture(docs, config).filter("copies > 0").select(id_struct, "copies")
    deduplicated = first_per_key(
        docs.withColumn(join_key, id_struct), [join_key], ["source", F.xxhash64("text")]
    )
    sampled = deduplicated.join(plan.toDF(join_key, copies_col), join_key)
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(join_key, copies_col)


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_running_total(
        sources, "rank", F.lit(1), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    ).drop("rank")


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until no new source hits its cap."""
    sources = materialize(sources, "sources")
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)

    def sum_where(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = F.sum("source_size") * config.total_share - sum_where(
            cap, is_capped
        )
        (next_words_per_weight,) = sources.select(
            F.try_divide(remaining_budget, sum_where(weight, ~is_capped))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
