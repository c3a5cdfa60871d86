"""Tests for CSV splitting, strict typing and type inference. The lines are synthetic, some deliberately malformed."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.functions.csv import split_fields
from ridelens.operators.small_tables import create_local_df
from ridelens.plans.uploads.loading import (
    csv_type_inference,
    csv_typed_records,
    csv_upload_load,
)
from ridelens.sources.csv_files import read_csv
from ridelens.sources.results import get_latest_results
from tests import support
from tests.odd_tables import HEADER
from tests.support import assert_rows, connect_duckdb, collect_sorted_rows, write_tables

EDGE_CASE_TEXT = st.text('a ,"\\\né🚕$\uffff', max_size=8)


def write_upload_lines(data_dir, *lines):
    return write_tables(
        data_dir,
        {
            "upload_lines": [
                (n, "a.csv", n, text) for n, text in enumerate(lines, start=1)
            ]
        },
    )


def written(field):
    if not set(field) & set('",'):
        return field
    return '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6), min_size=20, max_size=40)
)
def test_split_fields_round_trips_arbitrary_fields(spark, records):
    lines_df = create_local_df(
        spark, [(",".join(map(written, fields)),) for fields in records], "line string"
    )
    assert [
        fields for (fields,) in lines_df.select(split_fields("line")).collect()
    ] == records


def test_malformed_lines_are_retained_and_flagged(spark, tmp_path):
    valid_line = r'7,2024-03-10 02:30:00,5,1.5,TRUE,007," a \"b\", c"'
    lines = [valid_line, "  ", ",,,,,,", "7,,5", "7,soon, 5,x,yes,,", ",,,,,,,"]
    assert_rows(
        csv_upload_load(spark, write_upload_lines(tmp_path, HEADER, *lines)),
        [
            (
                2,
                7,
                datetime(2024, 3, 10, 2, 30),
                5,
                1.5,
                True,
                "007",
                ' a "b", c',
                False,
            ),
            (4, None, None, None, None, None, None, None, False),
            (5, 7, None, 5, None, None, None, None, True),
            (6, 7, None, None, None, None, None, None, True),
            (7, None, None, None, None, None, None, None, True),
        ],
    )


def test_single_outlier_widens_inferred_type(spark, tmp_path):
    cases = [
        ("1", "-2147483648", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9223372036854775808", "double"),
        ("1", "0.5", "double"),
        ("1", '"2"', "int"),
        ("1", " 2", "string"),
        ("1", "NaN", "string"),
        ("1", "true", "string"),
        ("TRUE", "false", "boolean"),
        ("2024-01-31 23:59:59", "2024-02-29 00:00:00", "timestamp"),
        ("2024-01-31 23:59:59", "2023-02-29 00:00:00", "string"),
        ("2024-01-31 23:59:59", "2024", "string"),
        ("", '""', "string"),
    ]
    typical, outliers, types = zip(*cases)
    data_dir = write_upload_lines(
        tmp_path,
        ",".join("abcdefghijklm"),
        *[",".join(typical)] * 50,
        ",".join(outliers),
    )
    assert (
        tuple(
            row.inferred_type
            for row in sorted(csv_type_inference(spark, data_dir).collect())
        )
        == types
    )


def test_records_are_published_with_inferred_schema(spark, tmp_path):
    data_dir = write_upload_lines(
        tmp_path / "in", "n,N,,a.b", "1,true,x,2.5", "2,,y,3,extra", "3"
    )
    csv_type_inference(spark, data_dir, str(tmp_path / "out"))
    records_df = get_latest_results(spark, str(tmp_path / "out")).read("records")
    assert records_df.dtypes == [
        ("n", "int"),
        ("N_2", "boolean"),
        ("_2", "string"),
        ("a.b", "double"),
    ]
    assert_rows(
        records_df, [(1, True, "x", 2.5), (2, None, "y", 3.0), (3, None, None, None)]
    )


@pytest.fixture
def csv_dir(sample_dir, tmp_path):
    with connect_duckdb(sample_dir) as connection:
        query = "SELECT file_name, list(line_text ORDER BY line_no) FROM upload_lines GROUP BY ALL"
        for file_name, lines in connection.sql(query).fetchall():
            (tmp_path / file_name).write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path)


def test_csv_directory_matches_upload_lines_table(
    spark, sample_dir, csv_dir, tmp_path_factory
):
    output_dir = str(tmp_path_factory.mktemp("out"))
    expected_rows = collect_sorted_rows(
        csv_type_inference(spark, sample_dir, output_dir)
    )
    assert_rows(csv_type_inference(spark, sample_dir, csv_dir=csv_dir), expected_rows)
    assert_rows(
        read_csv(spark, csv_dir),
        collect_sorted_rows(get_latest_results(spark, output_dir).read("records")),
    )


def test_edge_case_files_match_upload_lines_table(spark, tmp_path):
    lines = ["n,N,,z", "1,2,3,4", "\t", "  ", ",5,6,7" + "," * 21_000, ',"8",,']
    data_dir = write_upload_lines(tmp_path / "in", *lines)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text("\r\n".join(lines[:3]))
    (tmp_path / "files" / "b.csv").write_text("\n".join(["another,header", *lines[3:]]))
    expected_rows = [
        (0, "n", "string", 2),
        (1, "N", "int", 3),
        (2, "", "int", 2),
        (3, "z", "int", 2),
    ]
    assert_rows(csv_type_inference(spark, data_dir), expected_rows)
    assert_rows(
        csv_type_inference(spark, data_dir, csv_dir=str(tmp_path / "files")),
        expected_rows,
    )


def test_multi_partition_read_skips_only_the_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("7\n" * 2001)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows(read_csv(spark, str(tmp_path)), [(7,)] * 2000)


def test_values_populate_matching_typed_column(spark, tmp_path):
    lines = [
        "i,big,d,t,b,s",
        r'+4,3000000000,.5,2024-03-10 02:30:00,TRUE," a \"b\""',
        " ",
        '"",-1,1e3',
    ]
    fields = zip(
        lines[0].split(","),
        ("int", "bigint", "double", "timestamp", "boolean", "string"),
        (0, 0, 1, 2, 3, 4),
    )
    values = {
        2: (4, 3_000_000_000, 0.5, datetime(2024, 3, 10, 2, 30), True, ' a "b"'),
        4: (None, -1, 1e3, *[None] * 3),
    }
    expected_rows = [
        (
            line_id,
            index,
            name,
            dtype,
            *(record[index] if i == value_index else None for i in range(5)),
        )
        for index, (name, dtype, value_index) in enumerate(fields)
        for line_id, record in values.items()
    ]
    assert_rows(
        csv_typed_records(spark, write_upload_lines(tmp_path, *lines)), expected_rows
    )
