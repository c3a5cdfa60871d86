"""Input table schemas, and batch and streaming readers with schema validation.

Each table is stored as ``<data_dir>/<name>.parquet``, either a single file or an optionally partitioned directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from ridelens.sources import files

SCHEMAS: dict[str, dict[str, str]] = {
    "rides": {
        "id": "bigint",
        "driver_id": "bigint",
        "rider_id": "bigint",
        "date_time": "timestamp_ntz",
        "distance": "int",
        "cancelled": "boolean",
        "star_rating": "int",
    },
    "drivers": {
        "id": "bigint",
        "birth_date": "date",
        "median_income": "int",
        "vehicle_make": "string",
        "vehicle_year": "int",
        "vehicle_color": "string",
    },
    "riders": {"id": "bigint", "student": "boolean", "sex": "string"},
    "ride_reviews": {"ride_id": "bigint", "review": "string"},
    "joined_all": {
        "ride_id": "bigint",
        "driver_id": "bigint",
        "date_time": "timestamp_ntz",
        "cancelled": "boolean",
        "star_rating": "int",
        "review": "string",
        "driver_birth_date": "date",
        "driver_median_income": "int",
        "vehicle_year": "int",
        "vehicle_color": "string",
        "vehicle_make": "string",
    },
    "ride_scores": {
        "ride_id": "bigint",
        "model_version": "string",
        "scored_at": "timestamp_ntz",
        "star_rating": "int",
        "predicted_rating": "double",
        "probability": "array<double>",
        "prediction": "int",
    },
    "upload_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "stop_words": {"word": "string"},
}

# Source types that are accepted and cast to each declared type. Booleans may be stored as 0/1.
_CASTABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint", "bigint"},
    "boolean": {"tinyint", "smallint", "int", "bigint"},
    "double": {"float"},
    "array<double>": {"array<float>"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when an input table has a missing column or an incompatible column type."""


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate a DataFrame against the named input schema and cast its columns to the declared types."""
    actual_types = dict(df.dtypes)
    mismatches = {
        column: dtype
        for column, dtype in SCHEMAS[name].items()
        if actual_types.get(column) != dtype
    }
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in mismatches.items()
        if actual_types.get(column) not in _CASTABLE_TYPES.get(dtype, ())
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    casts = {column: col(column).cast(dtype) for column, dtype in mismatches.items()}
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its stored schema, so missing columns are not silently read as nulls."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read and validate multiple input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema and at most ``max_files`` files per micro-batch.

    The schema of existing files, in particular the latest, is validated as in ``read_table`` before the stream starts.
    """
    path = f"{data_dir}/{name}.parquet"
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)

    if not files.is_directory(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        stream = reader.schema(spark.read.parquet(path).schema).parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )
    elif latest_file := _find_latest_file(spark, path):
        conform_to_schema(
            spark.read.option("basePath", path).parquet(latest_file), name
        )
        stream = reader.schema(spark.read.parquet(path).schema).parquet(path)
    else:
        stream = (
            reader.schema(get_schema_ddl(name))
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
    return conform_to_schema(stream, name).select(*SCHEMAS[name])


def _find_latest_file(spark: SparkSession, directory: str) -> str | None:
    files_df = spark.read.format("binaryFile").load(directory)
    return files_df.agg(max_by("path", struct("modificationTime", "path"))).first()[0]
