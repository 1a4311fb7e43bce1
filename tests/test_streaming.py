"""Tests that each stream produces the same final table regardless of batching, restarts and replays."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from foldcast import schema
from foldcast.cli import main
from foldcast.operators.forecast_log import filter_valid_forecasts
from foldcast.operators.outliers import exact_quartiles
from foldcast.operators.rolling import get_series_tails
from foldcast.plans import streams_sql
from foldcast.sources.tables import observations, read_table, get_table_path
from foldcast.streaming.deliveries import DeliveryUpsert
from tests import tables
from tests.compare import assert_same_rows, run_sql


def make_feed_batches(data_dir: str) -> list[pa.Table]:
    """Split the feed into batches in arrival order. The first boundary splits the hot message's duplicates."""
    feed = pq.read_table(get_table_path(data_dir, "live_ticks"))
    feed = feed.sort_by([("received_at", "ascending"), ("event_id", "ascending")])
    return [feed[:400], feed[400:640], feed[640:]]


def make_forecast_batches(data_dir: str) -> list[pa.Table]:
    log = pq.read_table(get_table_path(data_dir, "forecasts"))
    return [log[:4_000], log[3_000:7_000], log[:0], log[7_000:]]


def test_file_upsert_does_not_overwrite_newer_rows_with_older_delivery(spark, tmp_path):
    input_dir = tmp_path / "in/s7"
    input_dir.mkdir(parents=True)
    for name, delivered_at, ticks in (
        ("newer", 2_000_000_000, (1, 2)),
        ("older", 1_000, (2, 3)),
    ):
        lines = [
            tables.HEADER,
            *(tables.make_csv_line(tick, str(delivered_at)) for tick in ticks),
        ]
        (input_dir / f"{name}.csv").write_text("\n".join(lines))
        os.utime(input_dir / f"{name}.csv", (delivered_at, delivered_at))
        main(["stream-files", str(input_dir.parent), f"{tmp_path}/job"])
    rows = (
        DeliveryUpsert(spark, f"{tmp_path}/job")
        .result()
        .select("series_id", "tick", "a")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(7, 1, 2e9), (7, 2, 2e9), (7, 3, 1e3)]


def test_stream_resumes_across_consecutive_table_replays(spark, awkward_dir, tmp_path):
    first_batch, *later_batches = make_feed_batches(awkward_dir)
    for name, batch in {
        "first": first_batch,
        "later": pa.concat_tables(later_batches),
    }.items():
        pq.write_table(batch[::-1], tmp_path / f"{name}.parquet")
        args = [f"{tmp_path}/{name}.parquet", f"{tmp_path}/job", "--replay"]
        assert (
            main(
                [
                    "stream-monitor",
                    *args,
                    "--history",
                    get_table_path(awkward_dir, "observations"),
                ]
            )
            == 0
        )
    actual_df = spark.read.parquet(f"{tmp_path}/job/days").drop("days")
    assert_same_rows(actual_df, run_sql(streams_sql.FEED_HEALTH, awkward_dir))


def get_ids_per_partition(data_dir: str) -> int:
    """Return an ID range width that splits the observations into a few partitions."""
    return (
        int(
            np.ptp(
                pq.read_table(get_table_path(data_dir, "observations"))[
                    "obs_id"
                ].to_numpy()
            )
        )
        // 3
    )
