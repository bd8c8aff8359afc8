"""Small tables built by the tests, written in the layout the jobs read."""

from __future__ import annotations

import datetime as dt

from ridelens.sources.tables import STATIONS_SCHEMA, TRIPS_SCHEMA, WEATHER_SCHEMA, table_path


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def trip(start=None, stop=None, duration=None, **cols):
    row = {f.name: None for f in TRIPS_SCHEMA.fields}
    row.update(starttime=ts(start), stoptime=ts(stop), tripduration=duration, **cols)
    return row


def weather(stn, year, mo, da, temp=50.0, max_=55.0, min_=45.0, wdsp="5.0", prcp=0.0, **cols):
    row = {f.name: None for f in WEATHER_SCHEMA.fields}
    row.update(stn=stn, wban="14732", year=year, mo=mo, da=da, temp=temp, max=max_, min=min_, wdsp=wdsp, prcp=prcp, **cols)
    return row


def station(usaf, name, lat=None, lon=None, wban="99999"):
    row = {f.name: None for f in STATIONS_SCHEMA.fields}
    row.update(usaf=usaf, wban=wban, name=name, lat=lat, lon=lon)
    return row


def write_tables(spark, root: str, trips=(), shards=None, stations=()):
    """Write ``trips``, ``stations`` and the shards (suffix -> rows) under ``root``."""
    spark.createDataFrame([tuple(r[f.name] for f in TRIPS_SCHEMA.fields) for r in trips], TRIPS_SCHEMA).coalesce(
        1
    ).write.parquet(table_path(root, "trips"))
    spark.createDataFrame(
        [tuple(r[f.name] for f in STATIONS_SCHEMA.fields) for r in stations], STATIONS_SCHEMA
    ).coalesce(1).write.parquet(table_path(root, "stations"))
    for suffix, rows in (shards or {}).items():
        spark.createDataFrame(
            [tuple(r[f.name] for f in WEATHER_SCHEMA.fields) for r in rows], WEATHER_SCHEMA
        ).coalesce(1).write.parquet(table_path(root, f"gsod20{suffix}"))
    return root
