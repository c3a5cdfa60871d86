"""Combined exploratory analysis report."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from ridelens.operators.crosstabs import pivot_counts
from ridelens.operators.profiles import aggregate_by_each
from ridelens.plans.drivers.activity import find_drivers_without_rides
from ridelens.plans.exploration.riders import count_student_rides
from ridelens.plans.exploration.vehicles import (
    count_rides_by_driver_and_rating,
    count_rides_by_rating_and_make,
)
from ridelens.runtime import ScratchSpace, run_concurrently
from ridelens.sources.results import Results, publishing
from ridelens.sources.tables import read_tables

_STUDENT_SECTIONS = {
    "day_part": "student_day_part",
    "month_of_year": "student_month",
    "day_of_week": "student_weekday",
}

# Sections also published in wide format, mapped to (row key name, row key type, pivot column type).
WIDE_SECTIONS = {
    "rating_by_make": ("star_rating", "int", "string"),
    "student_day_part": ("sex", "string", "string"),
    "student_month": ("sex", "string", "int"),
    "student_weekday": ("sex", "string", "int"),
}


def _build_section(
    name: str,
    cells: DataFrame,
    count_col: str,
    row_col: str | None = None,
    pivot_col: str | None = None,
) -> DataFrame:
    def cast_to_string(col_name: str | None) -> Column:
        return (lit(None) if col_name is None else col(col_name)).cast("string")

    return cells.select(
        lit(name), cast_to_string(row_col), cast_to_string(pivot_col), count_col
    )


def build_report_cells(
    rides: DataFrame, drivers: DataFrame, riders: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the non-empty cells of all sections in long format, with row and column values cast to strings.

    Rides are scanned twice: once by driver for three of the sections, and once by rider for the rest.
    """
    is_distance_null = isnull("distance")
    flag_cols = is_distance_null.alias("unmeasured"), when(
        is_distance_null, col("cancelled")
    ).alias("cancelled")
    counts = scratch.write(count_rides_by_driver_and_rating(rides, *flag_cols))
    null_distances = (
        counts.filter("unmeasured")
        .groupBy("cancelled")
        .agg(F.sum("n_rides").alias("n_rides"))
    )
    student_counts = count_student_rides(
        rides, riders, *_STUDENT_SECTIONS
    ).withColumnsRenamed(_STUDENT_SECTIONS)
    by_time = aggregate_by_each(
        student_counts,
        list(_STUDENT_SECTIONS.values()),
        [F.sum("n_rides").alias("n")],
        ["sex"],
    )
    sections = [
        _build_section(
            "inactive_drivers",
            find_drivers_without_rides(drivers, counts).groupBy().count(),
            "count",
        ),
        _build_section(
            "rating_by_make",
            count_rides_by_rating_and_make(counts, drivers),
            "n_rides",
            "star_rating",
            "vehicle_make",
        ),
        _build_section("null_distance", null_distances, "n_rides", "cancelled"),
        by_time.select("feature", "sex", "feature_value", "n"),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section", "row_value", "column_value", "n"
    )


def _write_pivoted_section(results: Results, report: DataFrame, section: str) -> None:
    row_col, row_type, pivot_type = WIDE_SECTIONS[section]
    cells = report.filter(col("section") == section).select(
        col("row_value").cast(row_type).alias(row_col),
        col("column_value").cast(pivot_type),
        "n",
    )
    results.write(section, pivot_counts(cells, row_col, "column_value", "n"))


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report inactive drivers, ratings by make, student ride patterns and the null-distance check.

    Returns one row per non-empty cell and publishes the result as ``report``. Also publishes the vehicle make
    table and the three student tables in wide format, each under its section name.
    """
    tables = read_tables(spark, data_dir, "rides", "drivers", "riders")
    with publishing(spark, output_dir) as results, ScratchSpace(spark) as scratch:
        report = results.write("report", build_report_cells(*tables, scratch))
        run_concurrently(
            spark,
            [
                partial(_write_pivoted_section, results, report, section)
                for section in WIDE_SECTIONS
            ],
        )
    return report
