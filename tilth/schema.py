"""Schemas and column names for readings at each pipeline stage."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERIES_SCHEMA = struct(sensor_id=STRING, reading_type=STRING)

# A raw measurement as reported by a device.
READING_SCHEMA = struct(
    sensor_id=STRING,
    timestamp=STRING,
    reading_type=STRING,
    value=DOUBLE,
    battery_level=DOUBLE,
)

# A reading with its lineage columns: source file and arrival time.
DELIVERED_SCHEMA = struct(READING_SCHEMA, source_file=STRING, arrived_at=TIMESTAMP)

# A reading as loaded from the upload folder.
UPLOADED_SCHEMA = struct(struct(path=STRING), READING_SCHEMA)

# The non-null values of an upload's extra columns, as strings keyed by column name; null if there are none. Uploads
# are untrusted, so a single map column keeps the table schema fixed no matter how many columns they contain.
EXTRAS_SCHEMA = struct(extras=MapType(STRING, STRING))

TRANSFORMED_SCHEMA = struct(
    READING_SCHEMA,
    raw_value=DOUBLE,
    anomalous_reading=BOOLEAN,
    timestamp_dt=TIMESTAMP,
    date=DATE,
    daily_avg_value=DOUBLE,
    daily_record_count=BIGINT,
    rolling_7day_avg=DOUBLE,
)

PUBLISHED_SCHEMA = struct(TRANSFORMED_SCHEMA, year=INT, month=INT, day=INT)

# One row of a data quality report. Numbers go in ``value`` and text in ``detail``.
FINDING_SCHEMA = struct(
    struct(section=STRING), SERIES_SCHEMA, metric=STRING, value=DOUBLE, detail=STRING
)

# One metric of a batch's row count audit. Only capped outliers are counted per reading type.
AUDIT_SCHEMA = struct(metric=STRING, reading_type=STRING, row_count=BIGINT)

SERIES_KEYS = tuple(SERIES_SCHEMA.names)
SERIES_DAY_KEYS = (*SERIES_KEYS, "date")
READING_COLUMNS = tuple(READING_SCHEMA.names)
REQUIRED_COLUMNS = ("sensor_id", "timestamp", "reading_type", "value")
MEASURE_COLUMNS = ("value", "battery_level")
MEAN_COLUMNS = ("daily_avg_value", "daily_record_count", "rolling_7day_avg")
