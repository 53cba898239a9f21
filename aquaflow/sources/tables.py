"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema keeps a job's types stable whatever the files
say and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WATER_READINGS = T.StructType([
    T.StructField("id_house", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("time_5min", T.TimestampNTZType()),
    T.StructField("water_consumption", T.DoubleType()),
    T.StructField("water_hot", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CONSUMPTION_FORECAST = T.StructType([
    T.StructField("id_house", T.LongType()),
    T.StructField("ds", T.TimestampNTZType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

HOUSE_REGISTRY = T.StructType([
    T.StructField("id_house", T.LongType()),
    T.StructField("unom", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("simple_address", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("n_fias", T.StringType()),
    T.StructField("nreg", T.StringType()),
])

HOUSE_STATUS = T.StructType([
    T.StructField("id_house", T.LongType()),
    T.StructField("unom", T.LongType()),
    T.StructField("status_incident", T.StringType()),
    T.StructField("house_health", T.StringType()),
])

#: The 16 text columns of the city address registry, in file order.
REGISTRY_COLUMNS = ["unom", "address", "simple_address", "district", "n_fias",
                    "d_fias", "nreg", "tdoc", "ndoc", "ddoc", "sostad",
                    "status", "dreg", "kladr", "p90", "p91"]

REGISTRY_RAW = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

STATUS_COMMANDS = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("route", T.StringType()),
    T.StructField("house_ref", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RETRAIN_LOG = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("date_relearn", T.DateType()),
    T.StructField("status_relearn", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "water_readings": WATER_READINGS,
    "consumption_forecast": CONSUMPTION_FORECAST,
    "house_registry": HOUSE_REGISTRY,
    "house_status": HOUSE_STATUS,
    "registry_raw": REGISTRY_RAW,
    "status_commands": STATUS_COMMANDS,
    "retrain_log": RETRAIN_LOG,
}


def table_location(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema stored in its files."""
    return spark.read.parquet(table_location(data_dir, name))
