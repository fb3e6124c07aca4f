"""Schemas shared by every module.

The record is one month of registrations of one make and model. Messages carry
it as one UTF-8 JSON object inside the envelope that Kafka readers deliver.
"""

from pyspark.sql import types as T

# Field names of the record, in their fixed order.
RECORD_FIELDS = ("Year", "Month", "Make", "Model", "Quantity", "Pct")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Month", T.IntegerType(), True),
        T.StructField("Make", T.StringType(), True),
        T.StructField("Model", T.StringType(), True),
        T.StructField("Quantity", T.IntegerType(), True),
        T.StructField("Pct", T.FloatType(), True),
    ]
)

# The columns a Kafka source delivers (headers left out), used for file-backed topics too.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# One committed read position of a consumer group.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)

# One line of a raw CSV file, as landed from a file drop.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

# Topic the records travel on, and the consumer group of the original clients.
DEFAULT_TOPIC = "vehicle_registrations"
DEFAULT_GROUP_ID = "console-consumer-15074"
