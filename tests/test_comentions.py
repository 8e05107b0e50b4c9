"""Test co-mention grouping with hubs (links shared by many tickers) and connected components."""

from itertools import pairwise
from random import Random

import pytest

from fundloom.operators.comentions import ComentionIndex
from fundloom.operators.components import connected_components
from fundloom.sources.tables import read_table, create_local_table
from tests.support import (
    create_input_df,
    make_hit,
    to_sorted_tuples,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write hits for 40 tickers: exclusive links, links shared by a few, and three hub links."""
    rng = Random(0)
    tickers = [f"T{i}" for i in range(40)]
    groups = [
        [ticker] for ticker in tickers for _ in range(rng.choice((0, 25, 50, 80, 80)))
    ]
    groups += [rng.sample(tickers, size) for size in [2] * 60 + [3] * 10 + [12, 12, 40]]
    mentions = [
        (ticker, f"link{i}") for i, group in enumerate(groups) for ticker in group
    ]
    hits = [
        make_hit(n, link, ticker)
        for n, (ticker, link) in enumerate([*mentions, ("LONE", None)])
    ]
    return write_tables(tmp_path_factory.mktemp("hubs"), news_hits=hits)


def test_funds_sharing_a_hub_are_grouped_only_if_connected_by_similarity(spark):
    # When only the hub is shared, two sets of 11 links fall below the similarity threshold,
    # but a set of 10 is similar enough to a set of 11.
    link_counts_by_hub = {
        "x": {"A": 11, "B": 11},
        "y": {"C": 11, "D": 11, "E": 10},
        "z": {"F": 10, "G": 10},
    }
    mentions = [
        (ticker, f"{ticker}{i}" if i else hub)
        for hub, link_counts in link_counts_by_hub.items()
        for ticker, num_links in link_counts.items()
        for i in range(num_links)
    ]
    hits = [
        make_hit(hit_id, link, ticker) for hit_id, (ticker, link) in enumerate(mentions)
    ]
    groups_df = ComentionIndex(
        create_input_df(spark, "news_hits", hits), team_size=1
    ).groups()
    assert "".join(values(groups_df, "group_ticker", "ticker")) == "ABCCCFF"


def test_link_shared_by_all_funds_is_not_exploded_into_pairs(spark):
    hits_df = spark.range(200_000).selectExpr("string(id) AS ticker", "'story' AS link")
    groups_df = (
        ComentionIndex(hits_df).groups().groupBy("group_ticker", "group_size").count()
    )
    assert to_sorted_tuples(groups_df) == [("0", 200_000, 200_000)]


def test_long_chains_stars_and_cycles_each_become_one_component(spark):
    nodes = Random(0).sample(range(1000), 1000)
    chain = nodes[:600]
    star = nodes[600:990]
    cycle = nodes[990:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    roots_df = connected_components(
        create_local_table(spark, edges, "one int, other int")
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node > min(component)
    ]
    assert to_sorted_tuples(roots_df) == sorted(expected)
