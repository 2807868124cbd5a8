"""Lists of labelled spans in texts, kept as arrays of (kind, start, end)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """The spans sorted by kind (as listed) and start, or by start and kind."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])

    def keyed(span: Column) -> Column:
        kind, start = rank[span["kind"]].alias("rank"), span["start"].alias("start")
        return F.struct(*([kind, start] if by_kind else [start, kind]), span["end"].alias("end"),
                        span["kind"].alias("kind"))

    return F.array_sort(F.transform(spans, keyed))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def free_of(taken: Sequence[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A test of whether [start, end) overlaps none of the taken spans."""
    ranked = sorted((a, b) for _, a, b in taken)
    starts, reach = [a for a, _ in ranked], list(accumulate((b for _, b in ranked), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or reach[before - 1] <= start

    return free
