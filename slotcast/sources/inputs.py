"""Schemas and readers for the input tables, each stored as a Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "wait_readings": (
        "ride string, date_time string, wait_time double, park string, source_file string"
    ),
    "download_files": "file_name string, downloaded_at timestamp, csv_text string",
    "daily_weather": (
        "weather_date string, max_temp double, avg_temp double, min_temp double, "
        "precipitation double"
    ),
    "weather_forecasts": (
        "bulletin_id bigint, issued_on date, target_date date, max_temp double, avg_temp double"
    ),
    "ride_models": (
        "model_id bigint, ride_label string, model string, saved_at timestamp, "
        "scale_min array<double>, scale_max array<double>, shape array<int>, weights array<double>"
    ),
    "issued_forecasts": (
        "forecast_id bigint, issued_at timestamp, ride string, model string, "
        "slot_time timestamp_ntz, prediction double"
    ),
    "watch_list": "url string, threshold double",
    "page_snapshots": (
        "snapshot_id bigint, url string, polled_at timestamp, status int, content_type string, "
        "html string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from any path after validating it against its declared schema."""
    require_columns(spark.read.parquet(path), SCHEMAS[name], path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_columns(df: DataFrame, schema: str, source_name: str) -> None:
    """Fail fast with ValueError if a declared column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    invalid_columns = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if invalid_columns:
        raise ValueError(
            f"{source_name} lacks the columns: {', '.join(invalid_columns)}"
        )
