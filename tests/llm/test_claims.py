"""Tests for seeds claiming neighbours concurrently, including neighbours that are also seeds."""

import random
from collections import defaultdict

from fundloom.llm.claims import claim_neighbours
from tests.support import measure_shuffle_write


def pack_windows(
    spark,
    lengths: list[int],
    hits: dict[int, list[int]],
    window_size: int,
    docs: tuple = (),
) -> list[list]:
    """Run two claim passes and return each window's (row, length) pairs, ordered by sequence ID."""
    docs = docs or range(len(lengths))
    pool_df = spark.createDataFrame(
        [
            (row, docs[row], length, row in hits, None, None, None)
            for row, length in enumerate(lengths)
        ],
        "row long, doc long, left long, asks boolean, "
        "filled long, sequence_id long, members array<long>",
    )
    ranked_hits = [
        (seed, row, rank)
        for seed, rows in hits.items()
        for rank, row in enumerate(rows, 1)
    ]
    hits_df = spark.createDataFrame(ranked_hits, "seed long, row long, rank int")
    segments_df = claim_neighbours(
        pool_df, hits_df, window_size, range(0, 2 * len(lengths), len(lengths))
    )
    sequences = defaultdict(list)
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        sequence = sequences[segment.sequence_id]
        assert segment.offset == sum(length for _, length in sequence)
        sequence.append((segment.row, segment.length))
    return list(sequences.values())


def test_claimed_seed_opens_no_window_and_releases_its_candidate(spark):
    # Seeds 1 and 2 skip the first pass, in which seed 4 is too late to claim row 0 and instead
    # takes row 3, the top-ranked hit of seed 2.
    hits = {0: [1], 1: [2], 2: [3, 5], 4: [0, 3]}
    assert pack_windows(spark, [4, 6, 4, 9, 2, 8], hits, 10) == [
        [(0, 4), (1, 6)],
        [(4, 2), (3, 8)],
        [(2, 4), (5, 6)],
    ]


def test_no_row_is_packed_twice_when_most_rows_are_seeds(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(300)]
    hits = {
        seed: [row for row in rng.sample(range(300), 12) if row != seed]
        for seed in rng.sample(range(300), 200)
    }
    windows = pack_windows(spark, lengths, hits, 16)
    rows = [row for segments in windows for row, _ in segments]
    assert len(windows) > 30 and len(rows) == len(set(rows))
    for segments in windows:
        seed, *neighbours = (row for row, _ in segments)
        assert neighbours and neighbours == [
            row for row in hits[seed] if row in neighbours
        ]
        assert all(length == lengths[row] for row, length in segments[:-1])
        assert segments[-1][1] > 0 and sum(length for _, length in segments) <= 16


def test_all_duplicates_are_claimed_in_one_round_with_at_most_one_per_window(spark):
    hits = {seed: [3, 4, 5, 6] for seed in range(3)}
    windows = pack_windows(
        spark, [2, 2, 2, 4, 4, 4, 9], hits, 10, docs=(0, 1, 2, 3, 3, 3, 6)
    )
    assert windows == [[(0, 2), (3, 4), (6, 4)], [(1, 2), (5, 4)], [(2, 2), (4, 4)]]


def test_seed_falls_back_to_next_duplicate_unless_it_is_longer(spark):
    hits = {0: [4, 5], 2: [4, 5, 6]}
    docs = (0, 1, 2, 3, 4, 4, 6)
    first_window = [(0, 2), (4, 4)]
    assert pack_windows(spark, [2] * 4 + [4, 4, 9], hits, 10, docs) == [
        first_window,
        [(2, 2), (5, 4), (6, 4)],
    ]
    assert pack_windows(spark, [2] * 4 + [4, 9, 9], hits, 10, docs) == [
        first_window,
        [(2, 2), (6, 8)],
    ]


def test_hits_shared_by_all_seeds_are_not_shuffled_per_seed(spark):
    count = 200
    hits = {seed: list(range(count, 2 * count)) for seed in range(count)}
    windows = []
    shuffle_write = measure_shuffle_write(
        spark, lambda: windows.extend(pack_windows(spark, [5] * 2 * count, hits, 10))
    )
    assert windows == [[(0, 5), (count, 5)], [(1, 5), (count + 1, 5)]]
    assert shuffle_write < 20 * count


def test_multiple_seed_blocks_match_single_block(spark, monkeypatch):
    rng = random.Random(1)
    docs = tuple(row - row % 2 for row in range(120))
    lengths = [1 + doc * doc % 7 for doc in docs]
    # Two of the four blocks contain no seeds.
    doc_hits = {seed: rng.sample(range(0, 120, 2), 6) for seed in range(0, 120, 2)}
    hits = {
        s: [d + n for d in doc_ids if d != s for n in (0, 1)]
        for s, doc_ids in doc_hits.items()
    }
    single_block_windows = pack_windows(spark, lengths, hits, 16, docs)
    monkeypatch.setattr("fundloom.llm.bids._HITS_PER_BLOCK", 250)
    assert (
        len(single_block_windows) > 10
        and pack_windows(spark, lengths, hits, 16, docs) == single_block_windows
    )


def test_seeds_with_no_hits_or_only_own_duplicates_open_no_windows(spark):
    assert pack_windows(spark, [3, 4], {0: [], 1: []}, 10) == []
    assert pack_windows(spark, [3, 3], {0: [1], 1: [0]}, 10, docs=(0, 0)) == []
