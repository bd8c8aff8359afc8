"""Consecutive-event pairs per entity, split into time segments so that no entity's
whole history has to sit in one task.

Events are partitioned by (entity, segment), where a segment is a span of time such as
one day, and paired with ``lag`` inside each partition.  The pairs that cross from one
segment to the next need only the first and last event of every segment, which a second,
much smaller window pairs by entity.  Both steps read the same shuffled events, so the
input is scanned and shuffled once, and an entity holding a large share of all events is
spread over as many tasks as it has segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    events: DataFrame,
    entity: str,
    segment: Column,
    order: Sequence[str],
    carry: Sequence[str],
    dedupe_columns: Sequence[str] = (),
) -> DataFrame:
    """Each event paired with the entity's previous event in ``order``.

    Returns the columns of the later event plus ``prev_<name>`` for each ``carry``
    column of the earlier one; an entity's first event has no pair.  ``segment`` must
    be non-decreasing in ``order`` (for example the date of the first ``order`` column).
    Ties in ``order`` are broken by the remaining ``dedupe_columns``; with
    ``dedupe_columns`` exact repeats over those columns are dropped first.
    """
    seg, first, last = "_segment", "_first", "_last"
    cols = list(events.columns)
    sort_cols = [*order, *[c for c in dedupe_columns if c not in order]]
    within = Window.partitionBy(entity, seg).orderBy(*sort_cols)
    rows = events.withColumn(seg, segment)
    if dedupe_columns:
        repeat = F.row_number().over(within) > 1
        for c in dedupe_columns:
            repeat = repeat & F.lag(c).over(within).eqNullSafe(F.col(c))
        rows = rows.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    rows = rows.select(
        *cols,
        seg,
        F.lag(F.lit(1)).over(within).isNull().alias(first),
        F.lead(F.lit(1)).over(within).isNull().alias(last),
        *[F.lag(c).over(within).alias(f"prev_{c}") for c in carry],
    )
    paired = [*cols, *[f"prev_{c}" for c in carry]]
    inside = rows.where(~F.col(first)).select(*paired)

    # In a segment of one event, that event is both the first and the last.
    across = Window.partitionBy(entity).orderBy(seg, F.col(first).desc())
    edges = rows.where(F.col(first) | F.col(last)).select(
        *cols,
        first,
        F.lag(F.lit(1)).over(across).isNotNull().alias("_follows"),
        *[F.lag(c).over(across).alias(f"prev_{c}") for c in carry],
    )
    return inside.unionByName(edges.where(F.col(first) & F.col("_follows")).select(*paired))
