"""Column names and schemas of every dataset, declared rather than inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The serving table's seven data columns, in table order.
SERVING_COLUMNS = [
    "equipment_id",
    "sensor_id",
    "timestamp",
    "temperature",
    "vibration",
    "group_name",
    "name",
]
# Day partition columns of bronze failures, silver and the serving table.
DAY_COLUMNS = ["year", "month", "day"]
# The intended key of the serving table.
KEY_COLUMNS = ["equipment_id", "sensor_id", "timestamp"]
# The fields parsed from one log line.
EVENT_COLUMNS = ["timestamp", "sensor_id", "temperature", "vibration"]
# Among rows sharing a key, the one kept is the first in this order, NULLs last.
SURVIVOR_ORDER = ["temperature", "vibration", "group_name", "name"]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw drops as landed tables.
LOG_LINES_SCHEMA = _struct(("line_id", LongType()), ("drop_date", DateType()), ("value", StringType()))
SENSOR_LINKS_SCHEMA = _struct(
    ("drop_date", DateType()), ("sensor_id", StringType()), ("equipment_id", StringType())
)
EQUIPMENT_DROPS_SCHEMA = _struct(
    ("drop_date", DateType()),
    ("equipment_id", LongType()),
    ("group_name", StringType()),
    ("name", StringType()),
)

# Raw files: the register is a JSON array, the sensor list a CSV with a header.
RAW_EQUIPMENT_SCHEMA = _struct(
    ("equipment_id", LongType()), ("group_name", StringType()), ("name", StringType())
)

# Bronze datasets.
BRONZE_EQUIPMENT_SCHEMA = RAW_EQUIPMENT_SCHEMA
BRONZE_SENSORS_SCHEMA = _struct(("equipment_id", StringType()), ("sensor_id", IntegerType()))
BRONZE_FAILURES_SCHEMA = _struct(
    ("timestamp", TimestampType()),
    ("sensor_id", IntegerType()),
    ("temperature", FloatType()),
    ("vibration", FloatType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)

# Silver, the change set and the serving table.
SERVING_SCHEMA = _struct(
    ("equipment_id", StringType()),
    ("sensor_id", IntegerType()),
    ("timestamp", TimestampType()),
    ("temperature", FloatType()),
    ("vibration", FloatType()),
    ("group_name", StringType()),
    ("name", StringType()),
)
SILVER_SCHEMA = StructType(
    SERVING_SCHEMA.fields + [StructField(c, IntegerType(), True) for c in DAY_COLUMNS]
)

SERVING_DDL = (
    "equipment_id STRING, sensor_id INT, timestamp TIMESTAMP, temperature FLOAT, "
    "vibration FLOAT, group_name STRING, name STRING"
)
SERVING_BY_DAY_DDL = SERVING_DDL + ", year INT, month INT, day INT"
