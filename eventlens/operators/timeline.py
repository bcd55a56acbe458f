"""Skew-aware window functions over each key's ordered events, which stay parallel even for hot keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    col,
    desc,
    explode,
    lead,
    lit,
    row_number,
)

from eventlens.operators.skew import SPLIT_ID, HotKeys, find_hot_keys
from eventlens.session import checkpoint

# Order by event time, breaking ties by arrival order.
EVENT_ORDER = ("ts", "seq")

_IS_CONTEXT_ROW = "_borrowed"
_CONSTANT_KEY = "_only_key"

# An aggregate function (F.sum, F.min or F.max) and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """The rows of each key in a total order.

    Non-hot keys stay in ``whole`` and use plain window functions, where chained steps share one shuffle.
    Hot keys are divided into splits, held in ``pieces`` and sorted by different tasks. Each split gets a few
    context rows that represent the rest of its key: boundary rows from adjacent splits, or one row with the
    running aggregate. These come from a checkpoint of the splits, so the input is read twice regardless of
    how many steps follow. Results are exact for both hot and non-hot keys.
    """

    whole: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None
    pieces: DataFrame | None = None
    is_cached: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = EVENT_ORDER,
        is_cached: bool = False,
    ) -> Self:
        """Create a timeline, running one light Spark job to detect hot keys. ``order_by`` must be unique within a key.

        Set ``is_cached`` if the caller keeps ``df`` cached. The first step then reads its splits from the cache
        and checkpoints only their few context rows.
        """
        return cls(
            df, keys, order_by, find_hot_keys(df, keys, order_by), is_cached=is_cached
        )

    @classmethod
    def single(cls, df: DataFrame, order_by: Sequence[str]) -> Self:
        """Create a global timeline under a constant key, which is split like any other key if it is hot."""
        return cls.of(df.withColumn(_CONSTANT_KEY, lit(0)), [_CONSTANT_KEY], order_by)

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.pieces is None
            else self.whole.unionByName(self.pieces.drop(SPLIT_ID))
        ).drop(_CONSTANT_KEY)

    def over(self, df: DataFrame) -> Self:
        """Reuse this timeline's sort order and split points for a ``df`` derived from it, without resampling.

        If there are hot keys to separate, ``df`` is checkpointed first to avoid computing it twice.
        """
        return replace(
            self,
            whole=df if self.hot is None else checkpoint(df),
            pieces=None,
            is_cached=False,
        )

    def each_row(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to filter rows or add columns between two steps, preserving the partitioning."""
        return replace(
            self,
            whole=func(self.whole),
            pieces=None if self.pieces is None else func(self.pieces),
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each key."""
        return self.running(**{name: (F.sum, lit(1))})

    def running(
        self,
        *,
        inclusive: bool = True,
        reverse: bool = False,
        **aggregates: RunningAggregate
    ) -> Self:
        """Add running sums, minima or maxima, starting from each key's first row, or its last if ``reverse``.

        ``running(clock=(F.max, F.col("ts")), inclusive=False)`` adds the maximum ``ts`` of the preceding rows.
        """

        def build_running_columns(
            window: WindowSpec, frame_end: int
        ) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return {
                name: agg_func(name).over(frame)
                for name, (agg_func, _) in aggregates.items()
            }

        def aggregate_preceding_splits(splits: DataFrame) -> list[DataFrame]:
            agg_exprs = [
                agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
            ]
            totals = splits.groupBy(*self.keys, SPLIT_ID).agg(*agg_exprs)
            return [
                totals.withColumns(
                    build_running_columns(
                        self._per_key().orderBy(*_sort_columns([SPLIT_ID], reverse)), -1
                    )
                )
            ]

        def build_columns(
            window: WindowSpec, *context_order: Column
        ) -> dict[str, Column]:
            ordered_window = window.orderBy(
                *context_order, *_sort_columns(self.order, reverse)
            )
            return build_running_columns(
                ordered_window, Window.currentRow if inclusive else -1
            )

        with_inputs = self.each_row(
            lambda df: df.withColumns(
                {name: expr for name, (_, expr) in aggregates.items()}
            )
        )
        return with_inputs._step(build_columns, aggregate_preceding_splits)

    def shifted(self, value: Column, **offsets: int) -> Self:
        """Add lag (negative offset) or lead (positive offset) columns of ``value``, null where there is no such row.

        ``shifted(F.col("ts"), previous_ts=-1, next_ts=1)`` adds the previous and next rows' timestamps.
        """

        def build_columns(window: WindowSpec, *_: Column) -> dict[str, Column]:
            return {
                name: lead(value, offset).over(window.orderBy(*self.order))
                for name, offset in offsets.items()
            }

        def get_boundary_rows(splits: DataFrame) -> list[DataFrame]:
            max_offsets = (
                (-min(offsets.values(), default=0), False),
                (max(offsets.values(), default=0), True),
            )
            return [
                self._edge_rows(splits, num_rows, reverse)
                for num_rows, reverse in max_offsets
                if num_rows > 0
            ]

        return self._step(build_columns, get_boundary_rows)

    def _step(
        self,
        build_columns: Callable[..., dict[str, Column]],
        get_context: Callable[[DataFrame], list[DataFrame]],
    ) -> Self:
        """Add window columns to the unsplit keys, and to the splits after a union with their context rows."""
        if self.hot is None:
            return replace(
                self, whole=self.whole.withColumns(build_columns(self._per_key()))
            )
        unsplit, splits = self.whole, self.pieces
        if splits is None:
            splits = unsplit.filter(self.hot.is_hot).withColumn(
                SPLIT_ID, self.hot.piece()
            )
            unsplit = unsplit.filter(~self.hot.is_hot)
        if self.is_cached:
            context_dfs = [checkpoint(context) for context in get_context(splits)]
        else:
            splits = checkpoint(splits)
            context_dfs = get_context(splits)
        combined = splits.withColumn(_IS_CONTEXT_ROW, lit(False))
        for context in context_dfs:
            combined = combined.unionByName(
                context.withColumn(_IS_CONTEXT_ROW, lit(True)), allowMissingColumns=True
            )
        combined = combined.withColumns(
            build_columns(self._per_key(SPLIT_ID), desc(_IS_CONTEXT_ROW))
        )
        result = combined.filter(~col(_IS_CONTEXT_ROW)).drop(_IS_CONTEXT_ROW)
        return replace(
            self,
            whole=unsplit.withColumns(build_columns(self._per_key())),
            pieces=result,
            is_cached=False,
        )

    def _edge_rows(self, splits: DataFrame, num_rows: int, reverse: bool) -> DataFrame:
        """For each split, return the ``num_rows`` rows of its key just before it, or just after it if ``reverse``."""
        boundary_window = self._per_key(SPLIT_ID).orderBy(
            *_sort_columns(self.order, not reverse)
        )
        key_window = self._per_key().orderBy(*_sort_columns(self.order, reverse))
        next_split_ids = array_compact(
            array(*[lead(SPLIT_ID, i + 1).over(key_window) for i in range(num_rows)])
        )
        return (
            splits.withColumn("_depth", row_number().over(boundary_window))
            .filter(col("_depth") <= num_rows)
            .withColumn(
                "_borrowers",
                array_remove(array_distinct(next_split_ids), col(SPLIT_ID)),
            )
            .select(
                *splits.drop(SPLIT_ID).columns, explode("_borrowers").alias(SPLIT_ID)
            )
        )

    def _per_key(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys)


def _sort_columns(columns: Sequence[str], reverse: bool) -> list[Column]:
    return [desc(name) if reverse else asc(name) for name in columns]
