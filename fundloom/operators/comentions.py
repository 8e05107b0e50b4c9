"""News co-mentions between funds, as ticker pairs and as connected groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.components import connected_components
from fundloom.operators.keys import lookup_join
from fundloom.settings import get_shuffle_partitions
from fundloom.sources.files import materialize

# A link with more tickers than this is a hub. Its tickers are hashed into groups of about this size.
MAX_TICKER_GROUP_SIZE = 64

PAIR_KEY = ("ticker_a", "ticker_b")


class ComentionIndex:
    """Index of each ticker's distinct links, used to count the links shared by ticker pairs.

    Rather than generating pairs per link, links with the same ticker group (the ``team`` column)
    are aggregated first, and only distinct groups are exploded into pairs. A hub's tickers are split
    into several groups, so array and task sizes do not grow with the ticker universe.
    """

    def __init__(self, hits: DataFrame, team_size: int = MAX_TICKER_GROUP_SIZE):
        coverage = materialize(hits.select("ticker", "link").distinct(), "coverage")
        links = coverage.filter(F.col("link").isNotNull())
        n_groups = F.ceil(F.count("*") / team_size).alias("n_teams")
        hubs = materialize(
            links.groupBy("link").agg(n_groups).filter("n_teams > 1"), "hubs"
        )
        self._sizes = coverage.groupBy("ticker").agg(F.count("link").alias("n"))
        self._ordinary = _non_hub_pair_counts(links.join(hubs, "link", "left_anti"))
        self._hub_links = None
        if not hubs.isEmpty():
            self._hub_links = materialize(links.join(hubs, "link"), "hub-links")

    def shared(self) -> DataFrame:
        """Return all ticker pairs that share a link, with the Jaccard ``overlap`` of their links."""
        counts = self._ordinary
        if self._hub_links is not None:
            counts = _sum_by_pair(counts.unionByName(_hub_pair_counts(self._hub_links)))
        overlap = F.expr("n_shared / (n_a + n_b - n_shared)")
        return self._with_sizes(counts).withColumn("overlap", overlap)

    def groups(self, overlap_denom: int = 20) -> DataFrame:
        """Group tickers transitively connected by overlaps of at least ``1 / overlap_denom``.

        The result is exact without enumerating all pairs of a hub, such as a story that mentions
        every fund.
        """
        if self._hub_links is None:
            edges = self._linked(self._ordinary, overlap_denom)
        else:
            counts = _sum_by_pair(
                self._ordinary.unionByName(self._hubs_also_shared(overlap_denom))
            )
            edges = self._linked(counts, overlap_denom).union(
                self._edges_through_hubs(overlap_denom)
            )
        roots = connected_components(edges)
        sizes = roots.groupBy(F.col("root").alias("group_ticker")).count()
        with_roots = self._sizes.join(roots, F.expr("ticker = node"), "left")
        members = with_roots.selectExpr(
            "ticker", "coalesce(root, ticker) AS group_ticker"
        )
        return lookup_join(members, sizes, ["group_ticker"]).selectExpr(
            "ticker", "group_ticker", "coalesce(count, 0) + 1 AS group_size"
        )

    def _hubs_also_shared(self, overlap_denom: int) -> DataFrame:
        """Return one row per shared hub for comparably sized pairs that share a non-hub link."""
        size_filter = f"least(n_a, n_b) * {overlap_denom} >= greatest(n_a, n_b)"
        return (
            self._with_sizes(self._ordinary)
            .filter(size_filter)
            .join(self._hub_links.selectExpr("ticker AS ticker_a", "link"), "ticker_a")
            .join(
                self._hub_links.selectExpr("ticker AS ticker_b", "link"),
                ["ticker_b", "link"],
            )
            .select(*PAIR_KEY, F.lit(1).alias("n_shared"))
        )

    def _edges_through_hubs(self, overlap_denom: int) -> DataFrame:
        """Return enough edges to connect all tickers that meet the threshold on shared hubs alone.

        This requires hubs to make up at least ``1 / overlap_denom`` of each ticker's links. Tickers
        with the same hubs and link count have the same neighbours, so only one representative
        (the ``delegate`` column) is compared per profile.
        """
        fingerprint = (F.bit_xor(F.xxhash64(F.lit(seed), "link")) for seed in (0, 1))
        profiles = materialize(
            self._hub_links.groupBy("ticker")
            .agg(F.count("*").alias("n_hubs"), F.array(*fingerprint).alias("hubs"))
            .join(self._sizes, "ticker")
            .filter(f"n_hubs * {overlap_denom} >= n"),
            "profiles",
        )
        profile_key = ["hubs", "n_hubs", "n"]
        representatives = profiles.groupBy(profile_key).agg(
            F.min("ticker").alias("delegate")
        )
        links = self._hub_links.join(
            representatives, F.expr("ticker = delegate"), "left_semi"
        )
        edges = materialize(
            self._linked(_hub_pair_counts(links), overlap_denom), "edges"
        )

        intra_profile = representatives.filter(
            _meets_overlap_threshold("n_hubs", "n", "n", overlap_denom)
        )
        inter_profile = representatives.join(
            edges.select(F.explode(F.array(*PAIR_KEY)).alias("delegate")),
            "delegate",
            "left_semi",
        )
        connected = materialize(
            intra_profile.unionByName(inter_profile).distinct(), "delegates"
        )
        return edges.union(
            profiles.join(connected, profile_key).select("delegate", "ticker")
        )

    def _linked(self, counts: DataFrame, overlap_denom: int) -> DataFrame:
        meets_threshold = _meets_overlap_threshold(
            "n_shared", "n_a", "n_b", overlap_denom
        )
        return self._with_sizes(counts).filter(meets_threshold).select(*PAIR_KEY)

    def _with_sizes(self, counts: DataFrame) -> DataFrame:
        for side in "ab":
            sizes = self._sizes.toDF(f"ticker_{side}", f"n_{side}")
            counts = lookup_join(counts, sizes, [f"ticker_{side}"])
        return counts.select(*PAIR_KEY, "n_shared", "n_a", "n_b")


def _meets_overlap_threshold(
    shared: str, size_a: str, size_b: str, overlap_denom: int
) -> Column:
    """Check that the Jaccard overlap is at least ``1 / overlap_denom``, in integer arithmetic."""
    return F.expr(f"{shared} * {overlap_denom} >= {size_a} + {size_b} - {shared}")


def _collect_ticker_groups(links: DataFrame, *keys: str) -> DataFrame:
    return links.groupBy(*keys).agg(
        F.sort_array(F.collect_list("ticker")).alias("team")
    )


def _non_hub_pair_counts(links: DataFrame) -> DataFrame:
    groups = (
        _collect_ticker_groups(links, "link")
        .filter("size(team) > 1")
        .groupBy("team")
        .count()
    )
    return _explode_ticker_pairs(groups.withColumn("other_team", F.col("team")))


def _hub_pair_counts(links: DataFrame) -> DataFrame:
    """Count shared hubs per ticker pair, using a separate join key for each pair of groups."""
    bucketed = links.withColumn("number", F.pmod(F.xxhash64("ticker"), "n_teams"))
    groups = _collect_ticker_groups(bucketed, "link", "n_teams", "number")
    left = groups.selectExpr(
        "link",
        "team",
        "number AS low",
        "explode(sequence(number, n_teams - 1)) AS high",
    )
    right = groups.selectExpr(
        "link",
        "team AS other_team",
        "number AS high",
        "explode(sequence(0L, number)) AS low",
    )
    group_pairs = (
        left.join(right, ["link", "low", "high"]).groupBy("team", "other_team").count()
    )
    # Each row explodes into thousands, so the partition count must not be based on size in bytes.
    n_partitions = get_shuffle_partitions(links.sparkSession)
    return _explode_ticker_pairs(
        group_pairs.repartition(n_partitions, "team", "other_team")
    )


def _explode_ticker_pairs(group_pairs: DataFrame) -> DataFrame:
    """Explode group pairs into ticker pairs and sum the link ``count`` for each ticker pair."""
    pair_exprs = ("least(one, other) AS ticker_a", "greatest(one, other) AS ticker_b")
    return _sum_by_pair(
        group_pairs.withColumn("same_team", F.expr("team = other_team"))
        .withColumn("one", F.explode("team"))
        .withColumn("other", F.explode("other_team"))
        .filter("one < other OR NOT same_team")
        .selectExpr(*pair_exprs, "count AS n_shared")
    )


def _sum_by_pair(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR_KEY).agg(F.sum("n_shared").alias("n_shared"))
