"""Test strict CSV loading. The malformed lines are synthetic test data."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbcount.functions import csv_fields
from curbcount.plans.handoff import queries
from curbcount.plans.handoff.loading import (
    LoadError,
    DeliveryUpsertTable,
    load_file,
    load_strict,
    validate_delivery,
)
from curbcount.plans.handoff.validation import parse_lines, repartition_lines_if_needed
from curbcount.schemas import DEMAND_SCHEMA, PUBLISHED_DEMAND_SCHEMA
from curbcount.sources.catalog import CatalogTable
from curbcount.sources.csv_files import get_single_data_file, read_lines
from curbcount.sources.dataset import Dataset
from tests.rows import (
    OTHER_TRACT,
    TRACT,
    make_csv_file_rows,
    make_csv_line,
    append_input_files,
    make_df,
)
from tests.support import assert_matches_sql

VALID_FIELD_CASES = [
    ("tract_id", " 00000000007 ", "00000000007"),
    ("tract_id", ' " a,""b" ', ' a,"b'),
    ("tract_id", "Null", "Null"),
    ("tract_id", '"null"', None),
    ("month", "+013", Decimal(13)),
    ("month", '""', None),
    ("trip_count", "9" * 38, Decimal("9" * 38)),
    ("car_share", "NULL", None),
    ("car_share", "  ", None),
    ("car_share", "1.5E-3", 0.0015),
    ("car_share", "-Infinity", -math.inf),
    ("bachelors_rate", "", None),
]
MALFORMED_LINE_CASES = [
    (make_csv_line(month='"1'), "quotes", None),
    (make_csv_line(month='1"'), "quotes", None),
    (make_csv_line(month='"1" 2') + ",1", "quotes", None),
    (make_csv_line(month="x") + ",", "field_count", None),
    (",".join(['"1"'] * 50_000), "field_count", None),
    (make_csv_line(tract_id='"' + '""' * 50_000 + '"'), "value", "tract_id"),
    (make_csv_line(month="100", car_share="x"), "value", "month"),
    (make_csv_line(households="1.0"), "value", "households"),
    (make_csv_line(total_pop="1" + "0" * 38), "value", "total_pop"),
    (make_csv_line(car_share='"1,5"'), "value", "car_share"),
    (make_csv_line(car_share='" 1"'), "value", "car_share"),
    (make_csv_line(car_share="nan"), "value", "car_share"),
    (make_csv_line(car_share="1e999"), "value", "car_share"),
    (",".join(DEMAND_SCHEMA.names), "value", "month"),
]


def _create_lines_df(spark, *files):
    return make_df(
        spark, "handoff_lines", [line for file_rows in files for line in file_rows]
    )


def test_fields_are_trimmed_unquoted_and_cast(spark):
    file_rows = make_csv_file_rows(
        "f", *(make_csv_line(**{name: text}) for name, text, _ in VALID_FIELD_CASES)
    )
    rows = (
        parse_lines(_create_lines_df(spark, file_rows))
        .filter("is_data")
        .orderBy("line_no")
        .collect()
    )
    actual = [
        (row.fault, row[name])
        for row, (name, _, _) in zip(rows, VALID_FIELD_CASES, strict=True)
    ]
    assert actual == [(None, value) for _, _, value in VALID_FIELD_CASES]


def test_malformed_lines_report_first_error(spark):
    file_rows = make_csv_file_rows("f", *(line for line, _, _ in MALFORMED_LINE_CASES))
    rows = (
        parse_lines(_create_lines_df(spark, file_rows))
        .filter("is_data")
        .orderBy("line_no")
        .collect()
    )
    assert [(row.fault, row.bad_column) for row in rows] == [
        case[1:] for case in MALFORMED_LINE_CASES
    ]


def test_validation_of_fuzzed_lines_matches_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        *'0179.eE+- ",',
        "",
        '""',
        "99",
        "NaN",
        "NULL",
        "null",
        "Infinity",
        "1" * 40,
    ]

    def make_fuzzed_line() -> str:
        text = "".join(rng.choices(tokens, k=rng.randint(1, 4)))
        field = rng.choice(["{}", '"{}"', ' "{}" ']).format(text)
        return make_csv_line(
            **{rng.choice([*DEMAND_SCHEMA.names[:4], DEMAND_SCHEMA.names[-1]]): field}
        )

    files = [make_csv_file_rows(str(i), make_fuzzed_line()) for i in range(5000)]
    data_dir = append_input_files(
        tmp_path, handoff_lines=[line for file_rows in files for line in file_rows]
    )
    assert_matches_sql(
        queries.check_handoff_files(spark, data_dir), data_dir, "check_handoff_files"
    )
    assert_matches_sql(
        queries.load_demand_csv(spark, data_dir), data_dir, "load_demand_csv"
    )


def test_typical_lines_pass_fast_validation(spark):
    file_rows = make_csv_file_rows(
        "f", make_csv_line(month=' "12" ', car_share="1.25E-4", walk_share="NULL")
    )
    is_valid = csv_fields.passes_fast_validation(
        F.col("line_text"), PUBLISHED_DEMAND_SCHEMA
    )
    assert [
        row.line_no
        for row in _create_lines_df(spark, file_rows).filter(is_valid).collect()
    ] == [2]


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    table = CatalogTable("strict_load.demand", str(tmp_path))
    report = load_strict(
        validate_delivery(
            _create_lines_df(spark, make_csv_file_rows("a", *[make_csv_line()] * 12))
        ),
        table,
    )
    assert (report.row_count, len(report.preview)) == (12, 10)
    table_schema = [row[:2] for row in spark.sql(f"DESCRIBE {table.name}").collect()]
    assert [name for name, _ in table_schema] == DEMAND_SCHEMA.names
    assert [data_type for _, data_type in table_schema[:3]] == [
        "varchar(11)",
        "decimal(2,0)",
        "decimal(38,0)",
    ]

    invalid_file = make_csv_file_rows(
        "b", make_csv_line(), "", make_csv_line(month="100")
    )
    with pytest.raises(LoadError, match=r"line 4 of b is bad \(value in month\)"):
        load_strict(validate_delivery(_create_lines_df(spark, invalid_file)), table)
    assert table.read(spark).count() == 12


def test_multi_split_load_skips_only_header_and_reports_malformed_line(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    csv_path = tmp_path / "demand.csv"
    table = CatalogTable("one_file.demand", str(tmp_path / "table"))
    lines = [make_csv_line(trip_count=str(i)) for i in range(300)]
    csv_path.write_text("\n".join(lines))
    assert spark.read.text(str(csv_path)).rdd.getNumPartitions() > 3
    load_file(spark, str(csv_path), table)

    csv_path.write_text("\n".join([*lines, "", make_csv_line(month="100")]))
    with pytest.raises(
        LoadError, match=r"line 302 of .*demand.csv is bad \(value in month\)"
    ):
        load_file(spark, str(csv_path), table)
    assert sorted(row.trip_count for row in table.read(spark).collect()) == list(
        range(1, 300)
    )


def test_lines_are_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    lines_df = _create_lines_df(spark, make_csv_file_rows("a", make_csv_line()))
    assert repartition_lines_if_needed(lines_df) is not lines_df
    for i in range(spark.sparkContext.defaultParallelism):
        data_dir = append_input_files(
            tmp_path, handoff_lines=make_csv_file_rows(str(i), make_csv_line())
        )
    lines_df = Dataset(spark, data_dir).handoff_lines()
    assert repartition_lines_if_needed(lines_df) is lines_df


def test_reload_is_idempotent_and_reports_aborted_files(spark, tmp_path):
    lines = make_csv_file_rows(
        "good", make_csv_line(), make_csv_line()
    ) + make_csv_file_rows("spoilt", make_csv_line(), "1,2")
    data_dir = append_input_files(tmp_path, handoff_lines=lines)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        queries.load_demand_csv(spark, data_dir, output_dir)
    assert queries.get_published_table(output_dir).read(spark).count() == 2
    assert [
        row.file_name
        for row in spark.read.parquet(f"{output_dir}/aborted_files").collect()
    ] == ["spoilt"]


def test_upsert_is_idempotent_and_independent_of_file_order(spark, tmp_path):
    older_file = make_csv_file_rows(
        "1",
        make_csv_line(),
        make_csv_line(tract_id=OTHER_TRACT),
        make_csv_line(month=""),
    )
    newer_file = make_csv_file_rows(
        "2", make_csv_line(trip_count="8"), make_csv_line(month="01", trip_count="")
    )
    invalid_file = make_csv_file_rows("3", make_csv_line(trip_count="9"), "1,2")
    target = DeliveryUpsertTable(spark, str(tmp_path))
    for files in ([newer_file], [older_file, invalid_file], [older_file]):
        target.merge(validate_delivery(_create_lines_df(spark, *files)))
    rows = (
        target.table.read()
        .select("tract_id", "trip_count", "file_name", "line_no")
        .collect()
    )
    assert set(rows) == {(TRACT, None, "2", 3), (OTHER_TRACT, 1, "1", 3)}
    assert target.keyless.read().select("file_name", "line_no").collect() == [("1", 4)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [str(i) if i % 7 else "" for i in range(1, 2001)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    rows = read_lines(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert [row[1:] for row in rows] == list(enumerate(lines, start=1)) * 2
    with pytest.raises(ValueError, match="found 2"):
        get_single_data_file(spark, str(tmp_path))
