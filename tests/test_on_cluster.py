"""Test queries that write results on a cluster with a mounted shared directory."""

import pytest

from curbcount.registry import all_queries, sql_files
from tests.support import assert_matches_sql

WRITING_QUERIES = [
    "audit_published_demand",
    "backfill_demand_by_month",
    "balance_trip_flows",
    "bootstrap_trend_intervals",
    "build_demand_layers",
    "census_demand_correlations",
    "census_principal_components",
    "clean_census",
    "clean_trips",
    "dashboard_boxes",
    "demand_box_by_no_car",
    "demand_concentration",
    "demand_regression",
    "demand_by_income_quintile",
    "flow_communities",
    "expected_tract_trips",
    "forecast_tract_demand",
    "export_demand_csv",
    "impute_median_income",
    "income_vs_household_demand",
    "income_vs_log_demand",
    "load_demand_csv",
    "high_demand_zones",
    "locate_pickups",
]


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_query_runs_with_mounted_shared_directory(
    spark, on_cluster, awkward_data, name
):
    result_df = all_queries()[name](spark, awkward_data)
    if name in sql_files():
        assert_matches_sql(result_df, awkward_data, name)
    else:
        assert result_df.collect()
