"""Declared schemas and constants of the sensor tables."""

from __future__ import annotations

from pyspark.sql import types as T

# In-band marker of a bad measurement.
SENTINEL = 999.99

# The three measurements every device sends.
READING_COLS = ["reading_1", "reading_2", "reading_3"]

# Column order of the readings tables (history, backfill, silver).
READINGS_COLUMNS = ["id", "reading_time", "device_type", "device_id", "device_operational_status",
                    *READING_COLS]

# Label column the classifiers learn.
LABEL = "device_operational_status"

READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reading_time", T.TimestampType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_operational_status", T.StringType()),
    T.StructField("reading_1", T.DoubleType()),
    T.StructField("reading_2", T.DoubleType()),
    T.StructField("reading_3", T.DoubleType()),
])

CURRENT_READINGS_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields + [T.StructField("ingest_time", T.TimestampType())])

PLANTS_SCHEMA = T.StructType([
    T.StructField("plant_id", T.IntegerType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("plant_type", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
])

PLANT_COLUMNS = ["plant_id", "plant_type", "start_date", "end_date"]

# Names of the input tables a deployment provides.
INPUT_TABLES = ["readings", "backfill", "current_readings", "plants", "runs", "model_versions"]
