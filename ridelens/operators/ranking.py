"""Top-k by an ordering, with a dense 1..k rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-task partial top-k followed by a merge of at most
    ``k`` rows per task, so only the k rows are ranked in one place.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(rank_col), "*")
