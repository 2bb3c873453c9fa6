"""Schemas of the tables that the library reads and publishes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Demand table schema. Column order matters because its CSV export is loaded by position.
DEMAND_SCHEMA = _struct(
    tract_id=_TEXT,
    month=_INT,
    trip_count=_LONG,
    trips_per_capita=_DOUBLE,
    trips_per_household=_DOUBLE,
    total_revenue=_DOUBLE,
    avg_trip_miles=_DOUBLE,
    avg_trip_minutes=_DOUBLE,
    avg_trip_total=_DOUBLE,
    avg_tip_rate=_DOUBLE,
    total_pop=_LONG,
    households=_LONG,
    commuters_16_over=_LONG,
    car_share=_DOUBLE,
    transit_share=_DOUBLE,
    walk_share=_DOUBLE,
    work_home_share=_DOUBLE,
    no_car_share=_DOUBLE,
    children_share=_DOUBLE,
    in_school_share=_DOUBLE,
    median_income=_DOUBLE,
    income_per_capita=_DOUBLE,
    bachelors_rate=_DOUBLE,
)
DEMAND_KEY = ["tract_id", "month"]


def _get_published_type(field: StructField) -> DataType:
    if field.name == "tract_id":
        return VarcharType(11)
    if field.name == "month":
        return DecimalType(2, 0)
    return DecimalType(38, 0) if field.dataType == _LONG else field.dataType


# Warehouse schema of the demand table, with length-limited key columns and decimal counts.
PUBLISHED_DEMAND_SCHEMA = _struct(
    **{field.name: _get_published_type(field) for field in DEMAND_SCHEMA}
)

TRIPS_SCHEMA = _struct(
    trip_id=_LONG,
    taxi_id=_TEXT,
    trip_start_timestamp=_TIMESTAMP_NTZ,
    trip_end_timestamp=_TIMESTAMP_NTZ,
    trip_seconds=_LONG,
    trip_miles=_DOUBLE,
    pickup_census_tract=_LONG,
    dropoff_census_tract=_LONG,
    fare=_DOUBLE,
    tips=_DOUBLE,
    tolls=_DOUBLE,
    extras=_DOUBLE,
    trip_total=_DOUBLE,
    payment_type=_TEXT,
    company=_TEXT,
    pickup_latitude=_DOUBLE,
    pickup_longitude=_DOUBLE,
    dropoff_latitude=_DOUBLE,
    dropoff_longitude=_DOUBLE,
)

CORRECTIONS_SCHEMA = StructType(
    [*_struct(correction_id=_LONG, published_at=_TIMESTAMP_NTZ), *TRIPS_SCHEMA]
)

# Multipolygon nested as polygons, rings and points. Each polygon's first ring is its exterior.
GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(_struct(lon=_DOUBLE, lat=_DOUBLE))))

BOUNDARIES_SCHEMA = _struct(
    geoid10=_TEXT,
    statefp10=_TEXT,
    countyfp10=_TEXT,
    tractce10=_TEXT,
    name10=_TEXT,
    namelsad10=_TEXT,
    commarea=_TEXT,
    commarea_n=_DOUBLE,
    notes=_TEXT,
    geometry=GEOMETRY_TYPE,
)

TEXT_LINES_SCHEMA = _struct(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)

DASHBOARD_STATES_SCHEMA = _struct(
    state_id=_LONG,
    month_min=_INT,
    month_max=_INT,
    income_min=_DOUBLE,
    income_max=_DOUBLE,
    no_car_min=_DOUBLE,
    no_car_max=_DOUBLE,
)

VIEW_SELECTIONS_SCHEMA = _struct(
    state_id=_LONG, sheet=_TEXT, tract=_TEXT, bin_index=_INT
)
