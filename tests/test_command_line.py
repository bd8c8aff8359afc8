"""The command line runs jobs into versioned outputs."""

from __future__ import annotations

import json

from ridelens.__main__ import available_jobs, main
from ridelens.sinks.versioned import read_current
from ridelens.sources.tables import DAILY_SCHEMA
from tests.conftest import table_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "daily_ride_stats" in names and "stream_dedup_trips" in names
    assert set(names) == set(available_jobs())


def test_daily_dataset_and_query_commands(spark, scratch_dir, capsys):
    root = table_dir("sf0.001")
    assert main(["daily-dataset", "--root", root, "--output", f"{scratch_dir}/daily"]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] > 0 and report["rejected"] >= 0
    assert main(["query", "rides_with_weather", "--root", root, "--output", f"{scratch_dir}/rww"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["query"] == "rides_with_weather"
    stored = read_current(spark, f"{scratch_dir}/rww", DAILY_SCHEMA)
    assert stored.count() == spark.read.parquet(f"{scratch_dir}/daily/_versions").count()
