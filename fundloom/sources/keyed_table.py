"""Upserts on plain Parquet: an output whose versions hold only the rows that changed."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName
from fundloom.operators.keys import (
    first_per_key,
    semi_join,
    anti_join,
    bitmap_prefilter,
    split_by_bitmap_filter,
)
from fundloom.settings import preferring
from fundloom.sources.clustering import (
    SMALL_PAGE_OPTIONS,
    PruningPredicates,
    cluster_by,
    build_pruning_predicates,
    apply_pruning_predicates,
)
from fundloom.sources.outputs import Output, Version

# Above this many layers, the newest ones are compacted into one to keep reads cheap.
MAX_LAYERS = 16

# Above this many rows, a table is bitmap-prefiltered before a join to reduce the shuffle.
SIEVE_ABOVE_ROWS = 5_000_000

RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read table with one row per key.

    An upsert atomically commits a new version (a layer) containing only the upserted rows, so its
    cost is proportional to the change. Reads merge the layers, keeping the latest row per key.
    """

    def __init__(
        self, output: Output, keys: Sequence[str], clustered_by: Sequence[str] = ()
    ):
        """``clustered_by`` must be functionally dependent on the key, and defaults to the key.

        A lookup on any clustering column skips the Parquet pages that cannot contain its values.
        """
        self._output = output
        self._keys = list(keys)
        self._clustered_by = clustered_by or keys

    @property
    def version(self) -> int:
        """The version number of the latest layer, or 0 if the table does not exist yet."""
        return next((version.number for version in self._versions()), 0)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``."""
        return _drop_tombstones(
            self._overlay(self._layers(as_of), {}, lambda rows: rows)
        )

    def matching(self, wanted: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows that match a row of ``wanted`` on all of its columns (a semi join)."""
        row_filter = partial(self._having_keys, wanted=wanted)
        predicates = build_pruning_predicates(wanted, self._clustered_by)
        return _drop_tombstones(
            self._overlay(self._layers(as_of), predicates, row_filter)
        )

    def changes(self, after: int) -> DataFrame:
        """Return the rows inserted or updated since version ``after``."""
        newer_versions = takewhile(
            lambda version: version.number > after, self._versions()
        )
        upserts = [
            version for version in newer_versions if not version.notes.get("merged")
        ]
        return (
            _drop_tombstones(self._newest(upserts, {}))
            if upserts
            else self.read().limit(0)
        )

    def upsert(self, rows: DataFrame, **metadata: int) -> None:
        """Insert or replace rows, at most one per key. Rows with ``_deleted`` true are deletes."""
        if "_deleted" not in rows.columns:
            rows = rows.withColumn("_deleted", F.lit(False))
        self._write(rows, extends=self.version, **metadata)
        if len(layers := self._layers()) > MAX_LAYERS:
            self._merge_layers(layers, metadata)

    def rivals(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that share a key with ``rows``, including some superseded ones."""
        stored_df = self._scan(
            self._layers(), build_pruning_predicates(rows, self._clustered_by)
        )
        return self._having_keys(stored_df, rows.select(self._keys))

    def winners(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the first of ``rows`` per key by ``order``, if it precedes all existing rows.

        Upserting only these rows makes writes idempotent and independent of batch order.
        """
        candidates_df = rows.withColumn("_new", F.lit(True))
        if self.version:
            existing_df = self.rivals(rows) if existing_df is None else existing_df
            candidates_df = candidates_df.unionByName(
                existing_df, allowMissingColumns=True
            )
        deduped_df = first_per_key(
            candidates_df, self._keys, [*order, F.asc_nulls_first("_new")]
        )
        return deduped_df.filter("_new").select(rows.columns)

    def follow(
        self, source: "KeyedTable", build_updates: Callable[[int], DataFrame]
    ) -> None:
        """Incrementally refresh this table from its source table.

        ``build_updates(last_synced)`` returns the rows to upsert for the source's changes after
        that version. The source version is committed with the rows, so a crash between updating
        the two tables loses no changes.
        """
        last_synced = (
            self._output.current().notes["source_version"] if self.version else 0
        )
        if last_synced < (latest := source.version):
            self.upsert(build_updates(last_synced), source_version=latest)

    def _overlay(
        self,
        layers: list[Version],
        predicates: PruningPredicates,
        row_filter: RowFilter,
    ) -> DataFrame:
        """Return the latest row per key, filtering the large base layer before the anti join.

        If the base is very large, only the rows that a delta may have replaced are joined.
        """
        *deltas, base = layers
        base_df = self._scan([base], predicates)
        if not deltas:
            return row_filter(base_df)
        changed_keys = self._scan(deltas, predicates).select(self._keys)
        current_df = self._newest(deltas, predicates)
        if base.n_rows > SIEVE_ABOVE_ROWS:
            base_df, unchanged_df = split_by_bitmap_filter(base_df, changed_keys)
            current_df = unchanged_df.unionByName(current_df)
        return anti_join(row_filter(base_df), changed_keys).unionByName(
            row_filter(current_df)
        )

    def _having_keys(self, stored_df: DataFrame, wanted: DataFrame) -> DataFrame:
        if sum(layer.n_rows for layer in self._layers()) > SIEVE_ABOVE_ROWS:
            stored_df = bitmap_prefilter(stored_df, wanted)
        return semi_join(stored_df, wanted.distinct())

    def _versions(self) -> Iterator[Version]:
        return filter(_has_rows_or_is_initial, self._output.versions())

    def _layers(self, as_of: int | None = None) -> list[Version]:
        return list(filter(_has_rows_or_is_initial, self._output.layers(as_of)))

    def _merge_layers(self, layers: list[Version], metadata: dict[str, int]) -> None:
        """Compact the newer half of the layers, plus older ones while no larger than the result.

        This limits write amplification: a large old layer is rewritten only once a comparable
        number of new rows has arrived.
        """
        count = len(layers) // 2 + 1
        while count < len(layers) and layers[count].n_rows <= sum(
            v.n_rows for v in layers[:count]
        ):
            count += 1
        compacted_df = self._newest(layers[:count], {}).drop("_version")
        parent_version = layers[count - 1].notes["extends"]
        self._write(compacted_df, merged=True, extends=parent_version, **metadata)

    def _write(self, rows: DataFrame, **metadata: int) -> None:
        with preferring(rows.sparkSession, SMALL_PAGE_OPTIONS):
            self._output.write(
                cluster_by(rows, self._clustered_by), counted=True, **metadata
            )

    def _scan(
        self, versions: Sequence[Version], predicates: PruningPredicates
    ) -> DataFrame:
        version_dfs = (
            apply_pruning_predicates(self._output.read(version), predicates).withColumn(
                "_version", F.lit(version.number)
            )
            for version in versions
        )
        return reduce(DataFrame.unionByName, version_dfs)

    def _newest(
        self, versions: Sequence[Version], predicates: PruningPredicates
    ) -> DataFrame:
        rows = self._scan(versions, predicates)
        return (
            first_per_key(rows, self._keys, [F.desc("_version")])
            if len(versions) > 1
            else rows
        )


class AppendOnlyTable(KeyedTable):
    """A keyed table with immutable rows, such as a log of processed deliveries."""

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return one row for each key that is not in the table yet."""
        return self.winners(rows, order=())

    def add(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet."""
        self.upsert(self.unseen(rows))

    def _overlay(
        self,
        layers: list[Version],
        predicates: PruningPredicates,
        row_filter: RowFilter,
    ) -> DataFrame:
        return row_filter(self._scan(layers, predicates))

    def _newest(
        self, versions: Sequence[Version], predicates: PruningPredicates
    ) -> DataFrame:
        return self._scan(versions, predicates)


def _has_rows_or_is_initial(version: Version) -> bool:
    """Check if a version has rows or created the table. Replayed batches leave empty versions."""
    return version.n_rows > 0 or not version.notes["extends"]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _deleted").drop("_deleted", "_version")
