"""Calendar expressions: dates from text parts, weekday names and ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a set of year, month and day parts forms no date, in the order they are tested.
DATE_PROBLEMS = ("missing_part", "not_a_number", "bad_month", "bad_day")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _problem_sql(y: str, m: str, d: str) -> str:
    # Parts are text, digits only, leading zeros optional; Gregorian leap years.
    yi, mi, di = (f"try_cast({p} AS BIGINT)" for p in (y, m, d))
    leap = f"(({yi} % 4 = 0 AND {yi} % 100 <> 0) OR {yi} % 400 = 0)"
    month_days = f"CASE WHEN {mi} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {mi} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return (
        f"CASE WHEN {y} IS NULL OR {m} IS NULL OR {d} IS NULL THEN 'missing_part' "
        f"WHEN NOT ({y} RLIKE '^[0-9]+\\\\z' AND {m} RLIKE '^[0-9]+\\\\z' AND {d} RLIKE '^[0-9]+\\\\z') THEN 'not_a_number' "
        f"WHEN {yi} IS NULL OR {mi} IS NULL OR {di} IS NULL THEN 'not_a_number' "
        f"WHEN {mi} < 1 OR {mi} > 12 THEN 'bad_month' "
        f"WHEN {di} < 1 OR {di} > {month_days} THEN 'bad_day' END"
    )


def date_problem(year: str, month: str, day: str) -> Column:
    """Why the text columns ``year``, ``month``, ``day`` form no real date (one of
    ``DATE_PROBLEMS``), NULL when they do."""
    return F.expr(_problem_sql(_q(year), _q(month), _q(day)))


def date_from_parts(year: str, month: str, day: str, on_invalid: str = "fail") -> Column:
    """The date of the text columns ``year``, ``month``, ``day``; NULL when a part is NULL.

    ``on_invalid="fail"`` raises at run time when the parts form no real date (the
    behaviour of parsing ``year-month-day`` text strictly); ``"null"`` yields NULL instead.
    The expression is written as one SQL expression, so building it costs one parse.
    """
    y, m, d = _q(year), _q(month), _q(day)
    made = f"make_date(try_cast({y} AS INT), try_cast({m} AS INT), try_cast({d} AS INT))"
    valid = f"({_problem_sql(y, m, d)}) IS NULL"
    if on_invalid == "null":
        return F.expr(f"CASE WHEN {valid} THEN {made} END")
    if on_invalid != "fail":
        raise ValueError("on_invalid must be 'fail' or 'null'")
    return F.expr(
        f"CASE WHEN {y} IS NULL OR {m} IS NULL OR {d} IS NULL THEN CAST(NULL AS DATE) "
        f"WHEN {valid} THEN {made} "
        f"ELSE CAST(raise_error(concat('date parts form no real date: ', concat_ws('-', {y}, {m}, {d}))) AS DATE) END"
    )


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_c(date), "EEEE")


def weekday_number(date: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_c(date)) + 1).cast("long")


def weekday_name_of_number(day_number: Column | str) -> Column:
    """Weekday name of an ISO weekday number (1 = Monday)."""
    monday = F.lit("2024-01-01").cast("date")
    return F.date_format(F.date_add(monday, (_c(day_number) - 1).cast("int")), "EEEE")


def iso_date_text(date: Column | str) -> Column:
    """The date as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_c(date), "yyyy-MM-dd")


def ride_date(ts: Column | str = "starttime") -> Column:
    """Wall-clock calendar date of a trip timestamp (no time zone is applied to NTZ values)."""
    return F.to_date(_c(ts))


def hour_start(time: str) -> Column:
    """Start of the wall-clock hour of timestamp column ``time``, in any session time zone."""
    t = _q(time)
    return F.expr(f"timestampadd(HOUR, hour({t}), cast(to_date({t}) as timestamp_ntz))")
