"""Resolve competing bids of seeds for their search hits, processed in blocks of bounded size.

A text is assigned to block ``row % num_blocks``, both as a seed and as a hit. A seed's hits stay in
its block, and blocks exchange only deduplicated lists of texts. A text that many seeds bid for is
therefore shuffled once per block rather than once per seed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    is_run_start,
    concat_ranges,
    to_bytes,
)
from fundloom.llm.tasks import Columns, map_cogroups
from fundloom.sources.files import IterationCheckpoint, materialize

_HITS_PER_BLOCK = 1 << 18
_WON_BID_COLUMNS = ("seed", "filled", "rank", "row", "doc", "left", "won")
_BID_COLUMNS = (*_WON_BID_COLUMNS, "fits")
_TASK_ROWS_SCHEMA = "task long, rows array<long>"
_STATE_SCHEMA = ", ".join(
    [_TASK_ROWS_SCHEMA, *(f"{name} binary" for name in _BID_COLUMNS)]
)


def resolve_bids(
    seeds: DataFrame, texts: DataFrame, window_size: int, num_passes: int
) -> DataFrame:
    """Return the winning bids as (seed, filled, rank, row, doc, left, won).

    ``won`` is the 1-based pass in which the hit was won. ``seeds`` has (seed, filled, members) and
    the ordered ``hits``; ``texts`` has (row, doc, left). The result does not depend on the number
    of blocks.
    """
    checkpoint = IterationCheckpoint("bids")
    seeds = checkpoint.replace(seeds)
    num_hits = seeds.selectExpr("nvl(sum(size(hits) + size(members)), 1)").first()[0]
    num_blocks = math.ceil((num_hits + texts.count()) / _HITS_PER_BLOCK)
    seeds = seeds.withColumn("task", F.col("seed") % num_blocks)
    texts = texts.withColumn("task", F.col("row") % num_blocks)

    def emit_subscriptions(seeds: Iterator[tuple]) -> Iterator[Columns]:
        tasks, seed_rows, hits = zip(*seeds)
        yield _route_to_blocks(
            np.unique(np.concatenate([seed_rows, *hits])), num_blocks
        ) | {"watcher": tasks[0]}

    def emit_bids(task: int, bids: pd.DataFrame) -> Iterator[Columns]:
        """Emit the block's next-pass bids and the ``rows`` that a lower-numbered seed bids for."""
        bids = _filter_active_bids(bids, window_size)
        yield {"task": task} | {
            name: [to_bytes(bids[name].to_numpy())] for name in _BID_COLUMNS
        }
        yield _route_to_blocks(
            bids["row"][bids["fits"] & (bids["seed"] < bids["row"])].unique(),
            num_blocks,
        )

    def init_state(seeds: pa.Table, messages: Iterator[tuple]) -> Iterator[Columns]:
        return emit_bids(
            seeds["task"][0].as_py(),
            _build_initial_bids(
                seeds, _index_messages_by_row(messages, "docs", "lefts")
            ),
        )

    def emit_offers(state: pa.Table, requested: Iterator[tuple]) -> Iterator[Columns]:
        """Emit the block's lowest-numbered bidder for each row.

        A seed requested by a lower-numbered seed skips this pass, and every other seed wins its own
        row. This ensures that no text both starts one window and is a neighbour in another.
        """
        if len(state):
            bids = _deserialize_bids(state)
            bids = bids[
                (bids["fits"] > 0)
                & ~bids["seed"].isin(_index_messages_by_row(requested).index)
            ]
            min_seeds = bids.groupby("row")["seed"].min()
            yield _route_to_blocks(
                min_seeds.index.to_numpy(), num_blocks, winners=min_seeds.to_numpy()
            )

    def advance_state(
        pass_number: int, state: pa.Table, messages: Iterator[tuple]
    ) -> Iterator[Columns]:
        return emit_bids(
            state["task"][0].as_py(), _apply_pass_results(state, messages, pass_number)
        )

    def emit_won_bids(state: pa.Table, messages: Iterator[tuple]) -> Iterator[Columns]:
        bids = _apply_pass_results(state, messages, num_passes)
        yield dict(bids[bids["won"] > 0].items())

    hit_lists = seeds.select("task", "seed", "hits")
    watched = materialize(
        map_cogroups(
            [hit_lists],
            num_blocks,
            emit_subscriptions,
            f"{_TASK_ROWS_SCHEMA}, watcher long",
        ),
        "watched",
    )

    def get_state_and_winners(checkpointed: DataFrame) -> list[DataFrame]:
        state = checkpointed.where("rows IS NULL").drop("rows")
        schema = f"{_TASK_ROWS_SCHEMA}, winners array<long>"
        requested = checkpointed.where("rows IS NOT NULL").select("task", "rows")
        inputs = [state.select("task", "seed", "row", "fits"), requested]
        offers = map_cogroups(inputs, num_blocks, emit_offers, schema)
        return [
            state,
            map_cogroups([offers, watched], num_blocks, _emit_winners, schema),
        ]

    lengths_schema = f"{_TASK_ROWS_SCHEMA}, docs array<long>, lefts array<long>"
    lengths = map_cogroups([texts, watched], num_blocks, _emit_lengths, lengths_schema)
    inputs = get_state_and_winners(
        checkpoint.replace(
            map_cogroups([seeds, lengths], num_blocks, init_state, _STATE_SCHEMA)
        )
    )
    for pass_number in range(1, num_passes):
        inputs = get_state_and_winners(
            checkpoint.replace(
                map_cogroups(
                    inputs,
                    num_blocks,
                    partial(advance_state, pass_number),
                    _STATE_SCHEMA,
                )
            )
        )
    return map_cogroups(
        inputs,
        num_blocks,
        emit_won_bids,
        ", ".join(f"{name} long" for name in _WON_BID_COLUMNS),
    )


def _build_initial_bids(seeds: pa.Table, texts: pd.DataFrame) -> pd.DataFrame:
    """Build each seed's ordered bids: for itself at rank 0, then for its non-member hits."""
    seed_df = seeds.select(["seed", "filled"]).to_pandas()

    def explode_with_rank(column: str, alias: str) -> pd.DataFrame:
        sizes = pc.list_value_length(seeds[column]).to_numpy()
        values = {
            alias: pc.list_flatten(seeds[column]).to_numpy(),
            "rank": concat_ranges(1, sizes),
        }
        return seed_df.take(seed_df.index.repeat(sizes)).assign(**values)

    bids = pd.concat(
        [seed_df.assign(row=seed_df["seed"], rank=0), explode_with_rank("hits", "row")]
    )
    bids = bids.merge(texts.set_axis(["doc", "left"], axis=1).reset_index(), on="row")
    bid_keys, member_keys = (
        pd.MultiIndex.from_frame(pairs[["seed", "doc"]])
        for pairs in (bids, explode_with_rank("members", "doc"))
    )
    bids = _select_best_copies(bids[(bids["rank"] == 0) | ~bid_keys.isin(member_keys)])
    return bids.assign(left=bids["left"] * (bids["rank"] > 0), won=0)


def _select_best_copies(bids: pd.DataFrame) -> pd.DataFrame:
    """Keep the best hit per (seed, doc) and the equal-length copies that directly follow it.

    All copies get the best hit's rank. Their order is rotated by seed to reduce contention.
    """
    grouped = bids.groupby(["seed", "doc"], sort=False)
    best = grouped[["row", "rank", "left"]].transform("first")
    is_consecutive = bids["row"] - best["row"] == bids["rank"] - best["rank"]
    rotation = (bids["row"] + bids["seed"]) % grouped["row"].transform("size")
    copies = bids.assign(rank=best["rank"], turn=rotation)[
        is_consecutive & (bids["left"] == best["left"])
    ]
    return copies.sort_values(["seed", "rank", "turn", "row"], ignore_index=True)


def _filter_active_bids(bids: pd.DataFrame, window_size: int) -> pd.DataFrame:
    """Return the active bids, with ``fits`` marking those that fill the window, one copy per rank.

    A seed is dropped once it has lost either the bid for itself or all of its other bids.
    """

    def cumulative_fill(mask: pd.Series | np.ndarray) -> pd.Series:
        return bids["filled"] + (bids["left"] * mask).groupby(bids["seed"]).cumsum()

    ranks = bids.groupby("seed")["rank"]
    is_won = bids["won"] > 0
    is_seed_active = (ranks.transform("min") == 0) & (ranks.transform("max") > 0)
    is_first_copy = is_run_start(bids["seed"].to_numpy()) | is_run_start(
        bids["rank"].to_numpy()
    )
    fits = is_first_copy & (cumulative_fill(is_first_copy) - bids["left"] < window_size)
    return bids.assign(fits=fits)[
        is_seed_active & (is_won | (cumulative_fill(is_won) < window_size))
    ]


def _apply_pass_results(
    state: pa.Table, messages: Iterator[tuple], pass_number: int
) -> pd.DataFrame:
    """Drop the bids lost in this pass and set ``won`` to ``pass_number`` on those newly won."""
    bids = _deserialize_bids(state)
    winners = (
        _index_messages_by_row(messages, "winners")["winners"]
        .reindex(bids["row"], fill_value=-1)
        .to_numpy()
    )
    is_winner = bids["seed"] == winners
    bids.loc[is_winner & (bids["rank"] > 0) & (bids["won"] == 0), "won"] = pass_number
    return bids[is_winner | (winners < 0)]


def _emit_lengths(texts: pa.Table, watched: Iterator[tuple]) -> Iterator[Columns]:
    rows, docs, remaining_tokens = (
        texts[name].to_numpy() for name in ("row", "doc", "left")
    )
    return _route_to_subscribers(
        watched, pd.Index(rows), docs=docs, lefts=remaining_tokens
    )


def _emit_winners(offers: pa.Table, watched: Iterator[tuple]) -> Iterator[Columns]:
    """Award each text to the lowest-numbered seed that bids for it."""
    rows, seeds = (
        pc.list_flatten(offers[name]).to_numpy() for name in ("rows", "winners")
    )
    min_seeds = pd.Series(seeds).groupby(rows).min()
    return _route_to_subscribers(watched, min_seeds.index, winners=min_seeds.to_numpy())


def _route_to_subscribers(
    watched: Iterator[tuple], rows: pd.Index, **payload: np.ndarray
) -> Iterator[Columns]:
    """Emit one message per subscribing block, with its subscribed rows and their payload."""
    for subscription in watched:
        indices = rows.get_indexer(subscription.rows)
        matched = {
            name: [values[indices[indices >= 0]]] for name, values in payload.items()
        }
        yield {
            "task": subscription.watcher,
            "rows": [subscription.rows[indices >= 0]],
        } | matched


def _route_to_blocks(
    rows: np.ndarray, num_blocks: int, **payload: np.ndarray
) -> Columns:
    """Partition the rows and their payload into one message per owning block."""
    tasks, sizes = np.unique(rows % num_blocks, return_counts=True)
    order = np.argsort(rows % num_blocks, kind="stable")
    columns = {"rows": rows} | payload
    to_list_array = partial(pa.ListArray.from_arrays, lengths_to_offsets(sizes))
    return {"task": tasks} | {
        name: to_list_array(values[order]) for name, values in columns.items()
    }


def _index_messages_by_row(messages: Iterator[tuple], *columns: str) -> pd.DataFrame:
    """Concatenate the given payload columns of a block's incoming messages, indexed by row."""
    messages = list(messages)
    rows, *payload = (
        np.concatenate(
            [np.empty(0, np.int64), *(getattr(message, name) for message in messages)]
        )
        for name in ("rows", *columns)
    )
    return pd.DataFrame(dict(zip(columns, payload)), pd.Index(rows, name="row"))


def _deserialize_bids(state: pa.Table) -> pd.DataFrame:
    (record,) = state.drop_columns("task").to_pylist()
    return pd.DataFrame(
        {name: from_bytes(data).astype(np.int64) for name, data in record.items()}
    )
