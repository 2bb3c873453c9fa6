"""Tests for merging corrections: ordering, idempotency, failed writes and incremental updates."""

import re

import pytest
from pyspark.sql import functions as F

from curbcount.plans.batch.census import prepare_census
from curbcount.plans.batch.demand import build_demand_table
from curbcount.plans.corrections.demand_refresh import IncrementalDemandTable
from curbcount.plans.corrections.trip_store import TripStore
from curbcount.sources.versioned import VersionedTable
from tests.rows import (
    NAN,
    make_census_row,
    make_correction,
    make_df,
    in_month,
    make_trip,
    values,
)
from tests.support import assert_same_rows, get_physical_plan


def test_merge_handles_out_of_order_and_duplicate_corrections(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    store.create(
        make_df(spark, "taxi_trips", [make_trip(1), make_trip(1), make_trip(2)])
    )
    base_files = store.base.read().inputFiles()
    batches = [
        [
            make_correction(7, 1, day=None, fare=1.0),
            make_correction(1, 3, day=2, fare=2.0),
        ],
        [
            make_correction(3, 1, day=5, fare=None, **in_month(4)),
            make_correction(2, 3, day=2, fare=3.0),
        ],
        [
            make_correction(9, 1, day=4, fare=4.0),
            make_correction(1, 3, day=2, fare=2.0),
        ],
    ]
    versions = []
    for batch in batches:
        store.merge(make_df(spark, "trip_corrections", batch))
        versions.append(store.overlay.version())

    assert_same_rows(
        store.read().select("trip_id", "status", "correction_id", "fare", "taxi_id"),
        [
            (1, "corrected", 3, None, "cab"),
            (2, "original", None, 10.0, "cab"),
            (3, "added", 2, 3.0, "cab"),
        ],
    )
    assert versions == [2, 3, 3]
    assert (
        store.base.read().inputFiles() == base_files
        and store.overlay.read().count() == 4
    )

    merged_rows = store.read().collect()
    store.compact()
    store.merge(make_df(spark, "trip_corrections", batches[0]))
    assert_same_rows(store.read(), merged_rows)
    assert store.overlay.read().isEmpty()


def test_incremental_demand_matches_full_rebuild_when_trip_changes_partition_twice(
    spark, tmp_path
):
    trip_rows = [
        make_trip(1),
        make_trip(1),
        make_trip(2, **in_month(8)),
        make_trip(3, tips=NAN, **in_month(9)),
    ]
    raw_trips_df = make_df(spark, "taxi_trips", trip_rows)
    raw_census_df = make_df(
        spark, "census_tracts", [make_census_row(), make_census_row(total_pop=2000.0)]
    )
    demand = IncrementalDemandTable(spark, str(tmp_path))
    census_df = prepare_census(raw_census_df)
    demand.create(raw_trips_df, census_df)
    table = demand.table
    august_files = table.read(["8"]).inputFiles()

    initial_log = [
        make_correction(1, 1, **in_month(4)),
        make_correction(2, 3, **in_month(9)),
    ]
    extended_log = [*initial_log, make_correction(3, 1, day=9, **in_month(5))]
    for corrections in (initial_log, extended_log, extended_log):
        demand.apply(make_df(spark, "trip_corrections", corrections), census_df)

    corrected_df = make_df(
        spark, "taxi_trips", [make_trip(**in_month(month)) for month in (5, 8, 9)]
    )
    assert_same_rows(table.read(), build_demand_table(corrected_df, raw_census_df))
    assert table.read(["8"]).inputFiles() == august_files


def test_correction_batches_accumulate_without_shuffling_stored_trips(
    spark, spread_out, tmp_path
):
    census_df = prepare_census(make_df(spark, "census_tracts", [make_census_row()]))
    demand = IncrementalDemandTable(spark, str(tmp_path))
    demand.create(
        make_df(spark, "taxi_trips", [make_trip(1, tips=1e300), make_trip(2)]),
        census_df,
    )
    for i in (1, 2):
        rows = [make_correction(i, i, trip_total=100.0 * i)]
        demand.apply(batch_df := make_df(spark, "trip_corrections", rows), census_df)
    assert_same_rows(
        demand.table.read().select("total_revenue", "avg_tip_rate"), [(300.0, 0.2)]
    )

    lookup_plan = get_physical_plan(demand.ledger.originals.matching(batch_df))
    assert (
        "Bucketed: true" in lookup_plan
        and len(re.findall(r"\) Exchange", lookup_plan)) == 1
    )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), F.col("part"))
    rows = [("a/b=c", 1), (None, 2)]
    table.create(values(spark, "part string, value int", rows))
    snapshot_df = table.read()

    failing_df = snapshot_df.withColumn("value", F.raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions(failing_df, table.partitions())
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(snapshot_df, ["a/b=c"])
    assert table.version() == 1

    table.upsert(values(spark, "part string, value int", [(None, 3)]), ["part"])
    assert_same_rows(table.read(), [("a/b=c", 1), (None, 3)])
    assert_same_rows(snapshot_df, rows)
    assert len(table.superseded_folders()) == 3
