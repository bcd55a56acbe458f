"""Sets of time ranges, used to prune reads to the data a micro-batch can affect."""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr

from eventlens.functions.time import Duration, as_timedelta

# Above this limit, ranges are merged across the smallest gaps. This reads more data but does not affect results.
_MAX_RANGES = 100


@dataclass(frozen=True)
class TimeRanges:
    """Disjoint time ranges in ascending order, with inclusive bounds."""

    stretches: tuple[tuple[datetime, datetime], ...]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[datetime, datetime]]) -> Self:
        merged: list[list[datetime]] = []
        for low, high in sorted(ranges):
            if merged and low <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], high)
            else:
                merged.append([low, high])
        widest_gap_indices = sorted(
            range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
        )
        split_indices = (
            [0, *sorted(widest_gap_indices[: _MAX_RANGES - 1]), len(merged)]
            if merged
            else []
        )
        return cls(
            tuple(
                (merged[start][0], merged[end - 1][1])
                for start, end in pairwise(split_indices)
            )
        )

    def __bool__(self) -> bool:
        return bool(self.stretches)

    def widened(
        self, earlier: Duration = "0 seconds", later: Duration = "0 seconds"
    ) -> Self:
        earlier, later = as_timedelta(earlier), as_timedelta(later)
        return self.covering(
            (low - earlier, high + later) for low, high in self.stretches
        )

    def days(self) -> Self:
        """Truncate the range bounds to midnight, since a date is treated as midnight when compared to a timestamp."""
        return self.covering(
            tuple(datetime(*ts.timetuple()[:3]) for ts in bounds)
            for bounds in self.stretches
        )

    def overlap(self, start: datetime, end: datetime) -> bool:
        """Return whether any range overlaps the half-open interval ``[start, end)``."""
        index = bisect_left(self.stretches, start, key=lambda bounds: bounds[1])
        return index < len(self.stretches) and self.stretches[index][0] < end

    def contain(self, ts_expr: str) -> Column:
        """Check that the SQL expression ``ts_expr`` is in any range, using comparisons that allow Parquet pushdown."""
        predicates = [
            f"{ts_expr} >= TIMESTAMP_NTZ'{low}' AND {ts_expr} <= TIMESTAMP_NTZ'{high}'"
            for low, high in self.stretches
        ]
        return expr(" OR ".join(predicates) or "false")
