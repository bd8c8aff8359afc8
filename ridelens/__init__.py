"""ridelens: bike-share trips related to daily weather, expressed as Spark DataFrame plans.

The library reads raw trip records, a weather-station list and yearly daily-weather
shards, rolls trips up into daily ride statistics, joins them with one station's
weather, and stores the results as Parquet, CSV or catalog tables.  Every plan is
built from DataFrame and Spark SQL operations so that Catalyst prunes columns,
pushes filters into the Parquet scans and plans partial aggregation before each
shuffle.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
