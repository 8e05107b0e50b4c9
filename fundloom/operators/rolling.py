"""Rolling statistics over the last N rows of a series.

Spark re-aggregates a sliding frame for every row, so a 200-row mean costs 200 updates per row.
This module aggregates only a short sliding block and builds longer frames from that block's
aggregates at earlier rows, which ``lag`` fetches in constant time. Means and co-moments are merged
with the pairwise formulas of Chan, Golub and LeVeque (1979). Unlike differences of cumulative sums,
these do not lose precision as the history grows, and a constant frame has exactly its value as the
mean and 0 as the standard deviation.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_ROWS = 10


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. One row per date keeps partitions bounded."""
    return Window.partitionBy("ticker").orderBy("date")


def global_date_window() -> WindowSpec:
    """Return a single-partition window ordered by date. Use only on tables with one row per date."""
    return Window.partitionBy(F.lit(0)).orderBy("date")


def forward_fill(value: Column | str, series: WindowSpec) -> Column:
    """Return the last non-null value up to and including each row, with unbounded lookback."""
    return F.last(value, ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, 0)
    )


@dataclass(frozen=True)
class RollingStat:
    """A rolling statistic over the non-null values of ``column`` in the last ``rows`` rows.

    The result is null with fewer than ``min_values`` values; by default the frame must be full.
    ``covariance`` pairs ``column`` with ``other``, which must be null on the same rows.
    """

    statistic: Literal["count", "min", "max", "mean", "stddev", "covariance"]
    column: str
    rows: int
    min_values: int | None = None
    other: str | None = None


@dataclass(frozen=True)
class Shifted:
    """The value of ``column`` lagged by ``rows_back`` rows. A negative offset gives a lead.

    If ``carried`` is set, the column is forward-filled before it is shifted.
    """

    column: str
    rows_back: int
    carried: bool = False


@dataclass(frozen=True)
class FeatureSet:
    """Output ``columns`` defined as row-wise expressions over the input and named ``lookups``."""

    lookups: Mapping[str, RollingStat | Shifted]
    columns: Mapping[str, Column]


def with_features(
    df: DataFrame, *feature_sets: FeatureSet, series: WindowSpec | None = None
) -> DataFrame:
    """Add the columns of any number of feature sets in two window passes.

    ``series`` defaults to a window partitioned by ticker and ordered by date.
    """
    helpers = _IntermediateColumns(series or ticker_window())
    lookups = {
        name: spec
        for features in feature_sets
        for name, spec in features.lookups.items()
    }
    resolved = {name: F.expr(helpers.resolve(spec)) for name, spec in lookups.items()}
    steps = (helpers.first_pass, helpers.second_pass, helpers.means, resolved)
    for step in filter(None, steps):
        df = df.withColumns(step)
    columns = {
        name: column
        for features in feature_sets
        for name, column in features.columns.items()
    }
    return df.withColumns(columns).drop(*(name for step in steps for name in step))


@dataclass
class _IntermediateColumns:
    """Intermediate columns shared between lookups, grouped in evaluation order."""

    series: WindowSpec
    first_pass: dict[str, Column] = field(default_factory=dict)
    second_pass: dict[str, Column] = field(default_factory=dict)
    means: dict[str, Column] = field(default_factory=dict)

    def resolve(self, spec: RollingStat | Shifted) -> str:
        """Return the SQL expression for a lookup, registering any helper columns it needs."""
        if isinstance(spec, RollingStat):
            return _FrameSqlBuilder(self, spec).statistic()
        return self.earlier(
            self.carried(spec.column) if spec.carried else spec.column, spec.rows_back
        )

    def carried(self, column: str) -> str:
        name = f"_carried_{column}"
        if name not in self.first_pass:
            self.first_pass[name] = forward_fill(column, self.series)
        return name

    def earlier(self, column: str, offset: int, default: str = "NULL") -> str:
        if offset == 0:
            return column
        name = f"_{column}_{'back' if offset > 0 else 'ahead'}_{abs(offset)}"
        if name not in self.second_pass:
            self.second_pass[name] = F.expr(f"lag({column}, {offset}, {default})").over(
                self.series
            )
        return name


class _FrameSqlBuilder:
    """Builds the SQL that merges the block aggregates of one window frame.

    A frame that must be full needs no counts: an incomplete block has a null mean, which propagates
    through the formula. In other frames, an empty block has zero-valued aggregates and zero weight.
    """

    def __init__(self, helpers: _IntermediateColumns, spec: RollingStat):
        self.helpers = helpers
        self.spec = spec
        self.size = BLOCK_ROWS if spec.rows % BLOCK_ROWS == 0 else spec.rows
        self.full = spec.min_values is None and spec.statistic in (
            "mean",
            "stddev",
            "covariance",
        )
        self.block_mean = "full_mean" if self.full else "mean"
        if self.full:
            self.counts = [str(self.size)] * (spec.rows // self.size)
        else:
            self.counts = self._blocks("count", spec.column)
        self.count = _sql_sum(self.counts)

    def statistic(self) -> str:
        spec = self.spec
        if spec.statistic == "count":
            return f"bigint{self.count}"
        if spec.statistic in ("min", "max"):
            merge_func = "least" if spec.statistic == "min" else "greatest"
            value = f"{merge_func}(NULL, {', '.join(self._blocks(spec.statistic, spec.column))})"
        elif spec.statistic == "mean":
            value = self._mean(spec.column)
        elif spec.statistic == "stddev":
            value = f"sqrt({self._covariance(spec.column, spec.column)})"
        else:
            value = self._covariance(spec.column, spec.other)
        return f"IF({self.count} >= {spec.min_values or spec.rows}, {value}, NULL)"

    def _mean(self, column: str) -> str:
        """Merge block means as deviations from an in-frame value, so constant frames are exact."""
        means = self._blocks(self.block_mean, column)
        reference = means[0] if self.full else self.helpers.carried(column)
        deviation_sum = _sql_sum(
            f"{n} * ({mean} - {reference})" for n, mean in zip(self.counts, means)
        )
        mean = f"{reference} + try_divide({deviation_sum}, {self.count})"
        name = f"_{self.block_mean}_{column}_over_{self.spec.rows}"
        self.helpers.means[name] = F.expr(mean if self.full else f"coalesce({mean}, 0)")
        return name

    def _covariance(self, x: str, y: str) -> str:
        x_mean, y_mean = self._mean(x), self._mean(y)
        blocks = zip(
            self.counts,
            self._blocks("covar_pop", x, y),
            self._blocks(self.block_mean, x),
            self._blocks(self.block_mean, y),
        )
        comoment = _sql_sum(
            f"{n} * ({block_cov} + ({block_x} - {x_mean}) * ({block_y} - {y_mean}))"
            for n, block_cov, block_x, block_y in blocks
        )
        return f"try_divide({comoment}, {self.count} - 1)"

    def _blocks(self, aggregate: str, *columns: str) -> list[str]:
        """Return the names of the columns holding each block's aggregate, newest block first."""
        zero_if_empty = aggregate in ("count", "mean", "covar_pop")
        block_col = "_".join(["", aggregate, *columns, str(self.size)])
        if block_col not in self.helpers.first_pass:
            block_agg = self._summary(aggregate, ", ".join(columns))
            if zero_if_empty:
                block_agg = F.coalesce(block_agg, F.lit(0.0))
            self.helpers.first_pass[block_col] = block_agg
        offsets = range(0, self.spec.rows, self.size)
        return [
            self.helpers.earlier(block_col, n, "0D" if zero_if_empty else "NULL")
            for n in offsets
        ]

    def _summary(self, aggregate: str, arguments: str) -> Column:
        frame = self.helpers.series.rowsBetween(1 - self.size, 0)

        def over_block(function: str) -> Column:
            return F.expr(f"{function}({arguments})").over(frame)

        if aggregate != self.block_mean:
            return over_block(aggregate)
        mean = F.least(
            F.greatest(over_block("avg"), over_block("min")), over_block("max")
        )
        return F.when(over_block("count") == self.size, mean) if self.full else mean


def _sql_sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"
