"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if not math.isnan(v) else "nan"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_result(spark_df, duck_rel, tol: float = 1e-9, ordered: bool = False) -> None:
    """Spark and DuckDB results have the same columns, types and rows."""
    s_names = spark_df.columns
    d_names = duck_rel.columns
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    s_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    d_types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in duck_rel.types]
    assert s_types == d_types, f"types differ: {s_types} vs {d_types}"
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in duck_rel.fetchall()]
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert all(_same(x, y, tol) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n duck  {b}"
