"""Test that streaming jobs match batch results regardless of micro-batching and restarts."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curbcount import schemas
from curbcount.plans.batch.census import prepare_census
from curbcount.plans.batch.trips import REQUIRED_COLUMNS
from curbcount.registry import all_queries
from curbcount.sources.dataset import Dataset
from curbcount.sources.versioned import VersionedTable
from curbcount.streaming import queries
from curbcount.streaming.runtime import StreamOutput, read_parquet_stream
from curbcount.streaming.trips import maintain_demand
from tests.awkward import make_edge_case_tables
from tests.rows import (
    TRACT,
    make_census_row,
    append_input_files,
    make_df,
    in_month,
    make_trip,
)
from tests.support import assert_matches_sql

STREAMING_QUERIES = [name for name in all_queries() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_resumes_after_crash_and_clean_stop(spark, tmp_path, monkeypatch, name):
    tables = make_edge_case_tables()
    run_query = all_queries()[name]
    output_dir = str(tmp_path / "out")

    def append_batch(batch_index: int) -> str:
        feeds = {
            feed: tables[feed][batch_index::2]
            for feed in ("taxi_trips", "trip_corrections")
        }
        if name == "stream_demand_adjustments":
            feeds["taxi_trips"] = [] if batch_index else tables["taxi_trips"]
        return append_input_files(tmp_path, **feeds)

    append_input_files(tmp_path, census_tracts=tables["census_tracts"])
    run_query(spark, append_batch(0), output_dir)
    data_dir = append_batch(1)

    replace_partitions = VersionedTable.replace_partitions

    def crash_after_write(*args):
        replace_partitions(*args)
        raise InterruptedError("crashed")

    if name != "stream_clean_trips":
        with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
            patch.setattr(VersionedTable, "replace_partitions", crash_after_write)
            run_query(spark, data_dir, output_dir)
    run_query(spark, data_dir, output_dir)
    assert_matches_sql(run_query(spark, data_dir, output_dir), data_dir, name)
    assert not spark.streams.active


def test_running_job_processes_late_trips(spark, tmp_path):
    data_dir = append_input_files(tmp_path, census_tracts=[make_census_row()])
    source_dir = tmp_path / "taxi_trips.parquet"
    source_dir.mkdir()
    raw_df = read_parquet_stream(
        spark,
        str(source_dir),
        schemas.TRIPS_SCHEMA,
        REQUIRED_COLUMNS,
        bytes_per_batch=1,
    )
    output = StreamOutput(spark, str(tmp_path / "out"), interval="1 second")
    job = maintain_demand(
        raw_df, prepare_census(Dataset(spark, data_dir).census()), output
    )
    try:
        assert job.read().collect() == []
        append_input_files(
            tmp_path, taxi_trips=[make_trip(), make_trip(), make_trip(**in_month(12))]
        )
        append_input_files(tmp_path, taxi_trips=[make_trip(trip_miles=5.0)])
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    monthly_rows = job.read().select("month", "trip_count", "avg_trip_miles").collect()
    assert sorted(monthly_rows) == [(3, 3, 3.0), (12, 1, 2.0)]


def test_deduplicates_trips_within_and_across_batches(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for rows in (
        [make_trip(1)] * 1000,
        [make_trip(1), make_trip(2)],
        [make_trip(1), make_trip(2)],
    ):
        daily_df = queries.stream_daily_unique_trips(
            spark, append_input_files(tmp_path, taxi_trips=rows), output_dir
        )
    assert daily_df.select("trip_count", "total_revenue").collect() == [(2, 24.0)]


def test_rejects_write_to_existing_table_after_checkpoint_loss(spark, tmp_path):
    queries.stream_peak_hours(
        spark,
        append_input_files(tmp_path, taxi_trips=[make_trip()]),
        str(tmp_path / "a"),
    )
    shutil.copytree(tmp_path / "a" / "rolling_hours", tmp_path / "b" / "rolling_hours")
    data_dir = append_input_files(tmp_path, taxi_trips=[make_trip(2), make_trip(3)])
    with pytest.raises(Exception, match="ahead of its stream"):
        queries.stream_peak_hours(spark, data_dir, str(tmp_path / "b"))


def test_late_trip_rewrites_only_its_date_partition(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    files_by_run = []
    table = StreamOutput(spark, output_dir).table(
        "rolling_hours", F.to_date("window_start")
    )
    for days in ([14, 15, 16], [15]):
        rows = [
            make_trip(trip_start_timestamp=datetime(2017, 3, day, 12)) for day in days
        ]
        peaks_df = queries.stream_peak_hours(
            spark, append_input_files(tmp_path, taxi_trips=rows), output_dir
        )
        files_by_run.append(set(table.read().inputFiles()))
    assert (len(files_by_run[0] & files_by_run[1]), len(files_by_run[1])) == (2, 3)
    assert peaks_df.collect() == [(TRACT, 12, 2, datetime(2017, 3, 15, 11, 15), 24.0)]


def test_rejected_rows_are_quarantined_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for rows in (
        [make_trip(1), make_trip(2, fare=-1.0)],
        [make_trip(3, **in_month(1, 1970))],
    ):
        queries.stream_rejection_monitor(
            spark, append_input_files(tmp_path, taxi_trips=rows), output_dir
        )
    quarantine_df = spark.read.parquet(f"{output_dir}/rejected_arrivals")
    assert quarantine_df.columns == [*schemas.TRIPS_SCHEMA.names, "outcome"]
    assert sorted(quarantine_df.select("trip_id", "outcome").collect()) == [
        (2, "money"),
        (3, "year"),
    ]


def test_rejects_files_missing_required_column(spark, tmp_path):
    missing_tips_df = make_df(spark, "taxi_trips", [make_trip()]).drop("tips")
    missing_tips_df.write.parquet(f"{tmp_path}/taxi_trips.parquet")
    with pytest.raises(ValueError, match="tips$"):
        queries.stream_clean_trips(spark, str(tmp_path))
