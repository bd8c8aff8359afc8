"""What moves daily ridership: lasting changes of its usual level, and rain apart from the season."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators.ordering import sort_bounded
from ridelens.plans.demand import daily_readings
from ridelens.plans.trips import rides_per_day
from ridelens.plans.weather import DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_STATION
from ridelens.sources.shards import read_shards
from ridelens.sources.tables import read_trips

MIN_PERIOD_DAYS = 28
PENALTY = 3.0
# Days from a wet day to the dry days of the same weekday that it is compared with.
MATCHED_DAYS = [-21, -14, -7, 7, 14, 21]


def best_periods(x: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Starts of the periods that minimise squared differences to the period means plus ``penalty``
    for each; at a tie the fewest periods."""
    n = len(x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = 0
    for end in range(min(shortest, n), n + 1):
        first = np.arange(max(end - shortest, 0) + 1)
        mean = (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + squares[end] - squares[first] - mean + penalty
        tied = np.flatnonzero(total <= total.min() + 1e-9)
        best = tied[np.argmin(periods[tied])]
        cost[end], periods[end], start[end] = total[best], periods[best] + 1, best
    found = [start[n]]
    while found[-1]:
        found.append(start[found[-1]])
    return found[::-1]


def ridership_level_shifts(trips: DataFrame, shortest: int = MIN_PERIOD_DAYS, penalty: float = PENALTY) -> DataFrame:
    """Periods of a steady usual level of daily rides, by date, and the change from one to the next.

    Rides are compared as logarithms, less the mean of their calendar month and weekday.  The days
    are cut where that explains more than the usual difference between successive days would.  One
    task cuts the series, which holds a number for each calendar day whatever the trips.
    """
    same = Window.partitionBy(F.month("ride_date"), F.dayofweek("ride_date"))
    days = rides_per_day(trips).select("ride_date", (F.log("num_rides") - F.avg(F.log("num_rides")).over(same)).alias("x"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("ride_date", ignore_index=True)
        x, n = days["x"].to_numpy(), len(days)
        noise = (np.diff(x) ** 2).mean() / 2 if n > 1 else 0.0
        starts = best_periods(x, shortest, penalty * noise * np.log(n))
        ends = [*starts[1:], n]
        level = np.exp([x[a:b].mean() for a, b in zip(starts, ends)])
        change = [None, *(level[1:] / level[:-1] - 1)]
        return pd.DataFrame({"first_date": days["ride_date"][starts].to_numpy(), "last_date": days["ride_date"][[e - 1 for e in ends]].to_numpy(), "ride_days": np.subtract(ends, starts), "level": level, "change": change})

    found = days.groupBy().applyInPandas(cut, "first_date date, last_date date, ride_days long, level double, change double")
    return sort_bounded(found, "first_date")


def rain_effect_matched_days(trips: DataFrame, shards: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """Rides of each wet day against dry days of the same weekday up to three weeks away, by date.

    ``effect`` is the share by which rides differ from the mean of the ``n_dry`` dry days.  Each dry
    day is sent to the dates it is compared with, so the days are read once.
    """
    rides = rides_per_day(trips).join(daily_readings(shards, station), F.col("ride_date") == F.col("weather_date")).select("ride_date", "precip_in", "num_rides")
    own = F.array(F.struct(F.lit(0).alias("shift"), F.lit(True).alias("wet")))
    matched = F.array(*[F.struct(F.lit(d).alias("shift"), F.lit(False).alias("wet")) for d in MATCHED_DAYS])
    sent = rides.where("precip_in >= 0").select("*", F.inline(F.when(F.col("precip_in") > 0, own).otherwise(matched)))
    dry = F.when(~F.col("wet"), F.col("num_rides"))
    met = sent.groupBy(F.date_add("ride_date", F.col("shift")).alias("ride_date")).agg(
        F.max(F.when(F.col("wet"), F.col("precip_in"))).alias("precip_in"),
        F.max(F.when(F.col("wet"), F.col("num_rides"))).alias("num_rides"),
        F.count(dry).alias("n_dry"),
        F.avg(dry).alias("dry_mean"),
    )
    out = met.where("num_rides IS NOT NULL AND n_dry > 0").withColumn("effect", F.col("num_rides") / F.col("dry_mean") - 1)
    return sort_bounded(out, "ride_date")


def run_ridership_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return ridership_level_shifts(read_trips(spark, root))


def run_rain_effect_matched_days(spark: SparkSession, root: str) -> DataFrame:
    return rain_effect_matched_days(read_trips(spark, root), read_shards(spark, root, DEFAULT_LOW, DEFAULT_HIGH))
