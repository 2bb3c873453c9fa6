"""Test data factories. Each row factory returns a valid row whose defaults a test can override."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from curbcount import schemas
from curbcount.plans.batch.census import NUMERIC_COLUMNS

NAN, INF = float("nan"), float("inf")
TRACT, OTHER_TRACT = "17031010100", "17031010200"

CENSUS_SCHEMA = StructType(
    [
        StructField("geo_id", StringType()),
        *(StructField(n, DoubleType()) for n in NUMERIC_COLUMNS),
    ]
)
TABLE_SCHEMAS = {
    "taxi_trips": schemas.TRIPS_SCHEMA,
    "trip_corrections": schemas.CORRECTIONS_SCHEMA,
    "text_trips": StructType(
        [
            StructField(f.name, StringType()) if f.name.endswith("_tract") else f
            for f in schemas.TRIPS_SCHEMA
        ]
    ),
    "census_tracts": CENSUS_SCHEMA,
    "tract_boundaries": schemas.BOUNDARIES_SCHEMA,
    "handoff_lines": schemas.TEXT_LINES_SCHEMA,
    "dashboard_states": schemas.DASHBOARD_STATES_SCHEMA,
    "view_selections": schemas.VIEW_SELECTIONS_SCHEMA,
}


def make_trip(trip_id: int = 1, **overrides) -> dict:
    return {
        "trip_id": trip_id,
        "taxi_id": "cab",
        "trip_start_timestamp": datetime(2017, 3, 15, 12),
        "trip_seconds": 600,
        "trip_miles": 2.0,
        "pickup_census_tract": int(TRACT),
        "dropoff_census_tract": int(OTHER_TRACT),
        "fare": 10.0,
        "tips": 2.0,
        "trip_total": 12.0,
        "payment_type": "Cash",
    } | overrides


def make_correction(
    correction_id: int, trip_id: int, day: int | None = 1, **overrides
) -> dict:
    published_at = datetime(2018, 3, day) if day else None
    return {"correction_id": correction_id, "published_at": published_at} | make_trip(
        trip_id, **overrides
    )


def in_month(month: int, year: int = 2017) -> dict:
    return {"trip_start_timestamp": datetime(year, month, 15, 12)}


def make_census_row(geo_id: str | None = TRACT, **overrides) -> dict:
    return {
        "geo_id": geo_id,
        "commuters_16_over": 400.0,
        "workers_16_and_over": 500.0,
        "households": 250.0,
        "total_pop": 1000.0,
        "commuters_by_car_truck_van": 200.0,
        "commuters_by_public_transportation": 100.0,
        "walked_to_work": 40.0,
        "worked_at_home": 100.0,
        "no_cars": 100.0,
        "bachelors_degree_2": 300.0,
        "children": 150.0,
        "in_school": 350.0,
        "median_income": 50000.0,
        "income_per_capita": 30000.0,
    } | overrides


def make_ring(*points: tuple) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in points]


def make_square(west: float, south: float, side: float = 1.0) -> list[dict]:
    east, north = west + side, south + side
    return make_ring(
        (west, south), (east, south), (east, north), (west, north), (west, south)
    )


def make_boundary(geoid10: str, *polygons: list, **overrides) -> dict:
    return {"geoid10": geoid10, "commarea": "1", "geometry": list(polygons)} | overrides


def make_csv_line(**overrides: str) -> str:
    fields = (
        dict.fromkeys(schemas.DEMAND_SCHEMA.names, "1")
        | {"tract_id": TRACT}
        | overrides
    )
    return ",".join(fields.values())


def make_csv_file_rows(file_name: str, *lines: str) -> list[dict]:
    numbered_lines = enumerate([",".join(schemas.DEMAND_SCHEMA.names), *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def values(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_input_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each given table in the data directory."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(table_name, rows), table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(folder)
