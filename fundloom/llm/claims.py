"""Pack windows with the unused neighbours of their seeds, using only row numbers and lengths.

The pool has one row per text that still has tokens ``left`` to place or whose window is open. Rows
with the same ID share a ``doc``. The seed of an open window carries its ``sequence_id``, the number
of tokens ``filled`` so far, and its ``members`` (docs); a window never adds the same doc twice as a
neighbour. A placement assigns the first ``length`` of a text's ``left`` tokens to a window.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.bids import resolve_bids
from fundloom.llm.bm25 import ShardSearcher
from fundloom.llm.tasks import Columns

PLACEMENT_COLUMNS = ("row", "left", "length", "sequence_id", "offset")

_INITIAL_SEARCH_DEPTH = 16


def claim_neighbours(
    pool: DataFrame, hits: DataFrame, window_size: int, id_offsets: range
) -> DataFrame:
    """Assign ``hits`` to all seeds in parallel and return the placements with their seed and doc.

    In each pass, a seed bids for enough of its best unused hits to fill its window, which may
    include other seeds. Won hits are always placed, so a seed only skips texts that are already
    claimed or have already bid as seeds themselves. One pass runs per element of ``id_offsets``. A
    new window's sequence ID is its seed's row plus the offset of the pass in which the seed first
    wins. A seed that wins nothing opens no window. Copies of a text share a rank, and a seed bids
    for them one at a time until it wins one.

    ``hits`` holds either each seed's ordered ``rows`` or (seed, row, rank) records.
    """
    seeds = pool.filter("asks").select(
        F.col("row").alias("seed"),
        F.coalesce("filled", "left").alias("filled"),
        F.coalesce("members", F.array("doc")).alias("members"),
    )
    seeds = seeds.join(_collect_hits_by_seed(hits), "seed")
    texts = pool.select("row", "doc", "left")
    won_bids = resolve_bids(seeds, texts, window_size, len(id_offsets))

    rank_spec = Window.partitionBy("seed").orderBy("rank")
    offset = F.col("filled") + F.sum("left").over(rank_spec) - F.col("left")
    unbounded_spec = rank_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    id_offset = (
        id_offsets.start + (F.min("won").over(unbounded_spec) - 1) * id_offsets.step
    )
    seed_windows = pool.filter("asks").selectExpr(
        "row AS seed", "sequence_id", "doc AS seed_doc"
    )
    won_bids = won_bids.join(seed_windows, "seed")
    won_bids = won_bids.withColumns(
        {"offset": offset, "first_won": id_offset + F.col("seed")}
    )
    neighbour_struct = (
        f"struct(row, doc, left, least(left, {window_size} - offset) AS length, offset)"
    )
    seed_struct = "struct(seed AS row, seed_doc AS doc, filled AS left, filled AS length, 0L AS offset)"
    opens_window = "sequence_id IS NULL AND offset = filled"
    placements_expr = f"inline(IF({opens_window}, array({seed_struct}, {neighbour_struct}), array({neighbour_struct})))"
    return won_bids.selectExpr(
        "seed", "coalesce(sequence_id, first_won) AS sequence_id", placements_expr
    )


def remove_placed(
    pool: DataFrame, placements: DataFrame, window_size: int
) -> DataFrame:
    """Remove placed tokens from the pool and flag seeds that won nothing as ``missed``."""
    text_updates = placements.select("row", "length")
    seed_updates = placements.selectExpr(
        "seed AS row", "offset + length AS reached", "sequence_id", "doc"
    )
    all_updates = text_updates.unionByName(seed_updates, allowMissingColumns=True)
    updates_by_row = all_updates.groupBy("row").agg(
        F.sum("length").alias("length"),
        F.max("reached").alias("reached"),
        F.min("sequence_id").alias("named"),
        F.when(F.count("doc") > 0, F.collect_list("doc")).alias("joined"),
    )
    updated_columns = {
        "left": F.expr("left - nvl(length, 0)"),
        "filled": F.coalesce("reached", "filled"),
        "sequence_id": F.coalesce("named", "sequence_id"),
        "members": F.coalesce(F.concat("members", "joined"), "members", "joined"),
        "missed": F.expr("missed OR asks AND reached IS NULL"),
    }
    joined = pool.join(updates_by_row, "row", "left")
    return (
        joined.withColumns(updated_columns)
        .select(pool.columns)
        .filter(f"left > 0 OR filled < {window_size}")
    )


def pack_sequentially(
    pool: pa.Table,
    queries: pa.ListArray,
    searcher: ShardSearcher,
    window_size: int,
    sequence_ids: Iterator[int],
) -> Iterator[Columns]:
    """Pack all remaining tokens of a slot-ordered pool, one window at a time.

    Open windows are filled first; after that, the shortest unused text becomes the next seed. When
    a seed runs out of unused neighbours, the next seed continues in the same window.
    """
    remaining = pool["left"].to_pylist()
    docs = pool["doc"].to_pylist()
    placements = []
    searcher.close(np.flatnonzero(np.array(remaining) == 0))

    def iter_shortest_first() -> Iterator[int]:
        for slot in np.argsort(pool["words"].to_numpy(), kind="stable").tolist():
            while remaining[slot]:
                yield slot

    def iter_neighbours(seed: int, members: set[int]) -> Iterator[int]:
        seed_slice = slice(seed, seed + 1)
        top_k = _INITIAL_SEARCH_DEPTH
        while len(queries[seed]):
            (hits,) = searcher.best(
                searcher.rows[seed_slice], queries[seed_slice], top_k
            )
            yield from (
                slot for slot in hits.slots.tolist() if docs[slot] not in members
            )
            if len(hits.slots) < top_k:
                return
            top_k *= 4

    def fill_window(
        sequence_id: int, offset: int, members: set[int], candidates: Iterator[int]
    ) -> bool:
        fallbacks = (
            itertools.chain([seed], iter_neighbours(seed, members)) for seed in seeds
        )
        for slot in itertools.chain(
            candidates, itertools.chain.from_iterable(fallbacks)
        ):
            length = min(remaining[slot], window_size - offset)
            placements.append(
                (searcher.rows[slot], remaining[slot], length, sequence_id, offset)
            )
            remaining[slot], offset = remaining[slot] - length, offset + length
            members.add(docs[slot])
            if not remaining[slot]:
                searcher.close(slot)
            if offset == window_size:
                return True
        return False

    seeds = iter_shortest_first()
    for slot in np.flatnonzero(pool["filled"].is_valid()).tolist():
        (open_window,) = pool.slice(slot, 1).to_pylist()
        members = set(open_window["members"])
        fill_window(
            open_window["sequence_id"],
            open_window["filled"],
            members,
            iter_neighbours(slot, members),
        )
    while fill_window(next(sequence_ids), 0, set(), iter(())):
        pass
    yield dict(
        zip(
            PLACEMENT_COLUMNS,
            np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T,
        )
    )


def _collect_hits_by_seed(hits: DataFrame) -> DataFrame:
    """Return one row per ``seed``, with its ``hits`` in rank order."""
    if "rows" in hits.columns:
        return hits.selectExpr("seed", "rows AS hits")
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "row")))
    return hits.groupBy("seed").agg(sorted_hits["row"].alias("hits"))
