"""Tests for batch job output, failure recovery and idempotent reruns."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbcount.cli import main
from curbcount.plans.batch import layers, queries
from curbcount.plans.batch.backfill import backfill, history_table
from curbcount.plans.batch.census import prepare_census
from curbcount.plans.quality.queries import quarantine_rejected_trips
from curbcount.schemas import DEMAND_SCHEMA, TRIPS_SCHEMA
from curbcount.sources.catalog import CatalogTable
from tests.rows import (
    OTHER_TRACT,
    TRACT,
    make_census_row,
    append_input_files,
    make_df,
    in_month,
    make_trip,
)
from tests.support import assert_same_rows


@pytest.fixture
def city(tmp_path) -> str:
    trip_rows = [
        make_trip(1, pickup_census_tract=int(OTHER_TRACT)),
        make_trip(2, **in_month(10)),
        make_trip(3, **in_month(2), fare=0.0),
        make_trip(4, **in_month(2, 2016)),
    ]
    census_rows = [make_census_row(), make_census_row(OTHER_TRACT)]
    return append_input_files(
        tmp_path / "data", taxi_trips=trip_rows, census_tracts=census_rows
    )


def test_explicit_paths_override_root_defaults():
    paths = layers.JobPaths.resolve(root="hdfs://lake/taxi/", census="/elsewhere")
    assert paths == layers.JobPaths(
        "hdfs://lake/taxi/taxi_trips.parquet",
        "/elsewhere",
        "hdfs://lake/taxi/processed",
    )
    with pytest.raises(ValueError, match="trips, output"):
        layers.JobPaths.resolve(census="/elsewhere")


def test_rerun_overwrites_partial_output_with_single_sorted_csv(spark, city, tmp_path):
    output_dir = tmp_path / "out"
    first_run_rows = queries.build_demand_layers(spark, city, str(output_dir)).collect()
    (output_dir / layers.CSV_LAYER / "part-unfinished.csv").write_text("1,2")
    (output_dir / layers.TRIP_LAYER / "part-unfinished.parquet").write_text("PAR1")
    assert_same_rows(
        queries.build_demand_layers(spark, city, str(output_dir)), first_run_rows
    )

    (csv_path,) = (output_dir / layers.CSV_LAYER).glob("part-*")
    header, *lines = csv.reader(csv_path.read_text().splitlines())
    assert header == DEMAND_SCHEMA.names
    assert [line[:2] for line in lines] == [
        [TRACT, "2"],
        [TRACT, "10"],
        [OTHER_TRACT, "3"],
    ]
    assert ",12.0,,1000," in csv_path.read_text()


def test_missing_input_column_fails_before_any_write(spark, city, tmp_path):
    paths = layers.JobPaths.resolve(city, census=f"{city}/taxi_trips.parquet")
    with pytest.raises(ValueError, match="census"):
        layers.build_output_layers(spark, paths)
    assert not (tmp_path / "data" / "processed").exists()


def test_staging_overwrites_table_and_export_with_valid_batch_input(
    spark, city, tmp_path
):
    staging_dir = tmp_path / "staged"
    for _ in range(2):
        assert queries.stage_trip_year(spark, city, str(staging_dir)).count() == 3
    queries.stage_census_snapshot(spark, city, str(staging_dir))
    staged_df = CatalogTable.in_folder(str(staging_dir), "taxi_trips").read(spark)
    assert (staged_df.count(), staged_df.columns) == (3, TRIPS_SCHEMA.names)
    assert list((staging_dir / "taxi_trips.parquet").glob("*.snappy.parquet"))
    assert_same_rows(
        queries.tract_month_demand(spark, str(staging_dir)),
        queries.tract_month_demand(spark, city),
    )


def test_replace_preserves_table_on_write_failure_or_row_count_mismatch(
    spark, tmp_path
):
    table = CatalogTable.in_folder(str(tmp_path), "numbers")
    df = spark.range(12)
    snapshot_df = table.replace(df)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            df.withColumn("id", F.expr("if(id < 5, id, raise_error('stopped'))"))
        )
    with pytest.raises(ValueError, match="3 rows instead of 4"):
        table.replace(spark.range(3), row_count=4)
    assert table.read(spark).count() == 12
    assert (table.replace(spark.range(3)).count(), snapshot_df.count()) == (3, 12)
    assert table.replace(df.toDF("other")).columns == ["other"]


def test_staging_refuses_to_overwrite_its_source(spark, city):
    with pytest.raises(ValueError, match="source"):
        queries.stage_trip_year(spark, city, f"file://{city}/")


def test_quarantine_preserves_all_columns_and_overwrites_on_rerun(
    spark, city, tmp_path
):
    for _ in range(2):
        quarantine_rejected_trips(spark, city, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_trips"))
    assert quarantine_df.columns == [*TRIPS_SCHEMA.names, "failed_rules", "first_rule"]
    assert [row.trip_id for row in quarantine_df.collect()] == [4]


def test_interrupted_backfill_resumes_from_incomplete_months(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_trip(**in_month(1, 1970)),
        make_trip(**in_month(2), fare=-1.0),
        make_trip(),
        make_trip(**in_month(4)),
    ]
    raw_df = make_df(spark, "taxi_trips", rows)
    census_df = prepare_census(make_df(spark, "census_tracts", [make_census_row()]))
    failing_table, table = (history_table(spark, str(tmp_path)) for _ in range(2))

    def fail_on_march_partition(demand_df, months):
        if "201703" in months:
            raise InterruptedError
        table.replace_partitions(demand_df, months)

    def get_trip_counts():
        return sorted(
            map(tuple, table.read().select("year", "month", "trip_count").collect())
        )

    monkeypatch.setattr(failing_table, "replace_partitions", fail_on_march_partition)
    with pytest.raises(InterruptedError):
        backfill(raw_df, census_df, failing_table)
    assert table.partitions() == {"197001", "201702"}
    assert backfill(raw_df, census_df, table) == [201703, 201704]
    assert backfill(raw_df, census_df, table) == []
    assert get_trip_counts() == [(1970, 1, 1), (2017, 3, 1), (2017, 4, 1)]

    restated_df = make_df(spark, "taxi_trips", rows[:3] * 2)
    assert backfill(restated_df, census_df, table, redo=[201703, 201704]) == [201703]
    assert get_trip_counts() == [(1970, 1, 1), (2017, 3, 2)]


def test_cli_publishes_tables_and_runs_queries(spark, city, tmp_path, capsys):
    main(["publish", "--root", city, "--table", "command_line.demand"])
    assert spark.table("command_line.demand").count() == 3
    main(
        ["load", f"{city}/processed/{layers.CSV_LAYER}", "--table", "command_line.copy"]
    )
    assert_same_rows(
        spark.table("command_line.copy"), spark.table("command_line.demand")
    )
    main(["run", "trip_rule_funnel", "--data", city, "--save", str(tmp_path)])
    assert "rows_dropped" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "trip_rule_funnel")).count() == 7


def test_cli_forwards_options_and_cleans_up_checkpoints(spark, city, tmp_path):
    def run_query(query_name, *options):
        main(["run", query_name, "--data", city, "--save", str(tmp_path), *options])
        return spark.read.parquet(str(tmp_path / query_name))

    output_args = "--output", str(tmp_path)
    assert run_query("tract_month_demand", "--year", "2016").select(
        "month"
    ).collect() == [(2,)]
    assert run_query("tract_month_demand", "--county", "06037").isEmpty()
    run_query("backfill_demand_by_month", *output_args, "--months-per-step", "3")
    append_input_files(
        Path(city),
        taxi_trips=[make_trip(5, **in_month(10)), make_trip(6, **in_month(2))],
    )
    reprocessed_df = run_query(
        "backfill_demand_by_month", *output_args, "--redo", "201710"
    )
    assert reprocessed_df.filter("trip_count = 2").select("month").collect() == [(10,)]

    append_input_files(Path(city), tract_boundaries=[])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"), "curbcount")
    checkpoints_before = set(checkpoint_dir.iterdir())
    run_query("refresh_views", *output_args, "--month-min", "3", "--month-max", "3")
    (mark,) = spark.read.parquet(str(tmp_path / "views" / "no_car")).collect()
    assert mark.avg_log_trips_per_household == pytest.approx(math.log10(1 / 250 + 0.01))
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["build", "--trips", "a"], "no path for census, output"),
        (["build", "--root", "/no/such/folder"], "Path does not exist"),
        (["publish", "--root", "a", "--table", "a; b"], "namespace.table"),
        (["run", "tract_flows", "--data", "a", "--seed", "1"], "takes no --seed"),
    ],
)
def test_cli_reports_invalid_arguments(spark, arguments, message, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(arguments)
    assert message in capsys.readouterr().err
