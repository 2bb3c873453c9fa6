"""Test that physical plans have the properties needed to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators import joins
from curbcount.operators.ranking import running_totals
from curbcount.operators.sampling import stratified_sample
from curbcount.operators.versions import deduplicate_by_key
from curbcount.plans.batch.demand import build_demand_table
from curbcount.plans.batch.trips import REQUIRED_COLUMNS, prepare_trips
from curbcount.plans.dashboard import queries as dashboard
from curbcount.registry import all_queries
from curbcount.sources.dataset import Dataset
from curbcount.sources.workspace import new_staging_path, stage
from tests.support import get_physical_plan

SINGLE_SCAN_QUERIES = [
    "annual_tract_demand",
    "approx_busiest_flows",
    "approx_taxis_per_tract",
    "approx_trip_quantiles",
    "area_demand_rollup",
    "dashboard_trend_lines",
    "demand_map",
    "demand_without_repeats",
    "monthly_trend_lines",
    "outlier_limit_sensitivity",
    "profile_raw_trips",
    "reconcile_demand_totals",
    "select_demand_by_marks",
    "tract_net_flow",
    "trip_duration_boxes",
    "trip_measure_histograms",
    "trip_rule_funnel",
]


@pytest.fixture
def tables(spark, awkward_data) -> Dataset:
    return Dataset(spark, awkward_data)


def _find_table_scans(df: DataFrame, table_name: str) -> list[str]:
    plan_nodes = get_physical_plan(df).split("\n\n")
    return [
        node
        for node in plan_nodes
        if "Location:" in node and f"/{table_name}.parquet" in node
    ]


def _parse_scan_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_cleaning_pushes_down_filters_and_avoids_shuffle(tables):
    trips_df = prepare_trips(tables.trips())
    (scan,) = _find_table_scans(trips_df, "taxi_trips")
    assert _parse_scan_columns(scan) == set(REQUIRED_COLUMNS)
    assert "GreaterThanOrEqual(trip_start_timestamp,2017-01-01" in scan
    assert "LessThan(trip_seconds,14400)" in scan
    assert "Exchange" not in get_physical_plan(trips_df)


def test_trips_are_partially_aggregated_before_single_shuffle(tables):
    plan = get_physical_plan(build_demand_table(tables.trips(), tables.census()))
    assert plan.count("hashpartitioning") == 1
    assert re.search(
        r"Join.*?HashAggregate.*? Exchange.*?HashAggregate.*?Scan", plan, re.DOTALL
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_report_scans_trips_once(spark, awkward_data, name):
    (scan,) = _find_table_scans(all_queries()[name](spark, awkward_data), "taxi_trips")
    assert _parse_scan_columns(scan) <= {*REQUIRED_COLUMNS, "trip_id", "taxi_id"}


def test_non_map_views_prune_geometry_columns(spark, awkward_data):
    (scan,) = _find_table_scans(
        dashboard.view_trend_lines(spark, awkward_data), "tract_boundaries"
    )
    assert _parse_scan_columns(scan) == {"geoid10"}


def test_window_group_limits_apply_before_shuffle(tables):
    trips_df = tables.trips()
    for limited_df in (
        deduplicate_by_key(trips_df, ["trip_id"]),
        stratified_sample(trips_df, "trip_id", ["fare"], 50),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(limited_df))


def test_broadcast_join_respects_row_limit(spark):
    def get_join_plan(row_count: int) -> str:
        right_df = joins.broadcast_if_small(spark.range(row_count), row_count)
        return get_physical_plan(spark.range(10**10).join(right_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(joins.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(joins.MAX_BROADCAST_ROWS + 1)


def test_ranking_distributes_skewed_group_across_partitions(spark, spread_out):
    df = spark.range(80_000).selectExpr("'only' AS group", "id")
    ranked_df = running_totals(df, ["id"], ["id"], ["group"])
    partition_ids = (
        ranked_df.select(F.spark_partition_id().alias("task"), "id_before")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < len(partition_ids) / 2


def test_intermediate_results_use_configured_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_staging_path(spark).startswith(shared_dir)
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_directory_updates_when_config_changes(spark, tmp_path, settings):
    new_staging_path(spark)
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": f"{tmp_path}/"})
    new_staging_path(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    new_staging_path(spark)
    assert (
        str(tmp_path) in checkpoint_dir
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )
