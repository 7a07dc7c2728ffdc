"""Schemas for the raw sources and the typed input tables."""

import re

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def fields(*base_fields: StructField, **types: DataType) -> StructType:
    """Build a schema of nullable fields: `fields(*OTHER_SCHEMA, extra=STRING)`."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


def column_name(json_key: str) -> str:
    """Convert a JSON key to a snake_case column name: `itemInSession` becomes `item_in_session`."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", json_key).lower()


# JSON schema of a catalog record: one song and its artist.
CATALOG_RECORD = fields(
    song_id=STRING,
    title=STRING,
    year=INT,
    duration=DOUBLE,
    num_songs=INT,
    artist_id=STRING,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)

# JSON schema of a log record: one app event. `ts` and `registration` are epoch milliseconds.
LOG_RECORD = fields(
    artist=STRING,
    auth=STRING,
    firstName=STRING,
    gender=STRING,
    itemInSession=BIGINT,
    lastName=STRING,
    length=DOUBLE,
    level=STRING,
    location=STRING,
    method=STRING,
    page=STRING,
    registration=DOUBLE,
    sessionId=BIGINT,
    song=STRING,
    status=BIGINT,
    ts=BIGINT,
    userAgent=STRING,
    userId=STRING,
)

LOG_EVENT = fields(**{column_name(field.name): field.dataType for field in LOG_RECORD})

LISTEN_LOG = fields(*LOG_EVENT, file_date=DATE)
CATALOG_UPDATES = fields(*CATALOG_RECORD, file_path=STRING, delivered_at=TIMESTAMP)
LOG_LINES = fields(file_path=STRING, line_no=BIGINT, body=STRING)
SONG_FILES = fields(file_path=STRING, body=STRING)
