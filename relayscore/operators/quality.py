"""Data-quality reports over messages and CSV lines.

Every report is a filter or a grouped aggregate with map-side combining, so
none gathers a key, file or group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.functions import csv as csvf
from relayscore.functions import json as jsonf
from relayscore.functions.payloads import decode_latin1, decode_utf8, has_non_ascii, is_valid_utf8, spelling_key
from relayscore.schema import RECORD_FIELDS, RECORD_SCHEMA
from relayscore.sources.csv_files import data_lines, header_lines


def invalid_utf8_messages(log: DataFrame) -> DataFrame:
    """Messages whose non-null value is not valid UTF-8, with their size in bytes."""
    bad = log.where(F.col("value").isNotNull() & ~is_valid_utf8("value"))
    return bad.select("partition", "offset", F.length("value").cast("int").alias("n_bytes"))


def replayed_payloads(log: DataFrame) -> DataFrame:
    """Payloads that occur more than once, and how their copies arose.

    Per distinct non-null payload: the number of messages carrying it, the
    number of partitions they sit in, how many copies directly follow the same
    payload at the previous offset of their partition (retried sends), and the
    first and last create times. Copies that are not retries come from whole
    files being replayed. The previous payload is found with an equi-join on
    (partition, offset + 1), which spreads over all tasks, rather than a window
    over topic partitions, which would hold a whole partition in one task.
    """
    msgs = log.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "value")
    previous = msgs.select("partition", (F.col("offset") + 1).alias("offset"), F.col("value").alias("_previous"))
    tagged = msgs.join(previous, ["partition", "offset"], "left")
    report = tagged.groupBy("value").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.size(F.collect_set("partition")).cast("int").alias("n_partitions"),
        F.count(F.when(F.col("_previous") == F.col("value"), 1)).alias("n_retried"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return report.where(F.col("n_messages") > 1).select(
        F.col("value").alias("payload"),
        F.length("value").cast("int").alias("n_bytes"),
        "n_messages",
        "n_partitions",
        "n_retried",
        "first_timestamp",
        "last_timestamp",
    )


def flag_corrupt(log: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """The record rule's fields plus ``corrupt``: malformed text or a mistyped value."""
    parsed = jsonf.with_parses(log, decode_utf8("value"), schema, keep=("partition", "offset"))
    corrupt = jsonf.corrupt_from(F.col("_text"), F.col("_shadow"), F.col("_record"), schema)
    return parsed.select("partition", "offset", *jsonf.record_columns(F.col("_record"), schema), corrupt.alias("corrupt"))


def tag_messages(log: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Every message with ``reason`` (null for a good message) and its record fields.

    A message is bad with the first reason that applies: null, empty,
    invalid_utf8, malformed (not one JSON object), mistyped (a field value of
    the wrong kind). Good messages carry their record; bad ones their value.
    """
    parsed = jsonf.with_parses(log, decode_utf8("value"), schema, keep=("partition", "offset", "value"))
    value, text, shadow, record = F.col("value"), F.col("_text"), F.col("_shadow"), F.col("_record")
    mistyped = F.size(jsonf.lost_from(record, shadow, jsonf.checked_fields(schema))) > 0
    reason = (
        F.when(value.isNull(), "null")
        .when(F.length(value) == 0, "empty")
        .when(~is_valid_utf8(value), "invalid_utf8")
        .when(jsonf.malformed_from(text, shadow), "malformed")
        .when(mistyped, "mistyped")
    )
    tagged = parsed.withColumn("reason", reason)
    good = F.col("reason").isNull()
    fields = [F.when(good, record[f.name]).alias(f.name) for f in schema.fields]
    return tagged.select(
        "partition",
        "offset",
        "reason",
        F.when(~good, value).alias("value"),
        *fields,
        F.when(good, "good").otherwise("quarantine").alias("quality"),
    )


def write_split_messages(log: DataFrame, path: str, schema: T.StructType = RECORD_SCHEMA) -> tuple[str, str]:
    """Write good messages as typed rows and bad ones with a reason, in one pass.

    Both land in one table partitioned by ``quality``, so every message is
    read, decoded and parsed once. Returns the folders of the typed records and
    of the quarantine.
    """
    tag_messages(log, schema).write.partitionBy("quality").parquet(path)
    return f"{path}/quality=good", f"{path}/quality=quarantine"


def read_quarantine(spark, folder: str) -> DataFrame:
    """The quarantine written by ``write_split_messages``."""
    return spark.read.parquet(folder).select("partition", "offset", "reason", "value")


def read_clean_records(spark, folder: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """The typed records written by ``write_split_messages``."""
    return spark.read.parquet(folder).select("partition", "offset", *[f.name for f in schema.fields])


def _repaired_value(raw: Column, kind: T.DataType) -> Column:
    """A number field's value from its marked text: strings that hold a number count as that number."""
    digits = F.regexp_replace(raw, f"^{jsonf.MARK}", "")
    number = F.when(digits.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"), digits.try_cast("double"))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        # Spark may put quotes around NaN and infinities that aren't strings.
        return F.when(raw.startswith(jsonf.MARK), number.cast(kind)).otherwise(F.trim(raw, F.lit('"')).try_cast(kind))
    return F.when(number == F.floor(number), number.try_cast(kind))


def repair_messages(quarantine: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """The messages with ``records``: what can be read of them without loss, or null.

    Text that isn't valid UTF-8 is read as ISO-8859-1, and a non-empty array of
    objects as one record per object. In number fields, strings that hold a JSON
    number count as that number, and whole numbers such as 2017.0 as integers. A
    message has records only if every field that is present gets a value in all of them.
    """
    value, columns = F.col("value"), quarantine.columns
    text = F.when(is_valid_utf8(value), decode_utf8(value)).otherwise(decode_latin1(value))
    texts = quarantine.withColumn("_text", text)
    single = F.array(F.struct(F.col("_text").alias("plain"), jsonf.mark_strings("_text").alias("marked")))
    elements = F.when(F.col("_text").rlike(r"^\s*\["), jsonf.element_texts("_text")).otherwise(single)
    parses = F.transform(
        "_elements",
        lambda e: F.struct(jsonf.parse_as_text(e["plain"], schema).alias("plain"), jsonf.parse_as_text(e["marked"], schema).alias("marked")),
    )

    def record(parse: Column) -> Column:
        fields = [
            (parse["plain"][f.name] if isinstance(f.dataType, T.StringType) else _repaired_value(parse["marked"][f.name], f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        return F.struct(*fields)

    def whole(parse: Column, found: Column) -> Column:
        is_object = parse["marked"].isNotNull() & parse["marked"][jsonf.CORRUPT_FIELD].isNull()
        return is_object & (F.size(jsonf.lost_from(found, parse["marked"], [f.name for f in schema.fields])) == 0)

    read = texts.withColumn("_elements", elements).withColumn("_parses", parses).withColumn("_records", F.transform("_parses", record))
    checks = F.zip_with("_parses", "_records", whole)
    complete = (F.size("_records") > 0) & F.forall(checks, lambda c: F.coalesce(c, F.lit(False)))
    return read.select(*columns, F.when(complete, F.col("_records")).alias("records"))


def payload_schema_by_day(log: DataFrame) -> DataFrame:
    """Per UTC day: the payloads' top-level keys, the kinds of their values and how many messages carry each.

    Only payloads that begin with a complete JSON object count. ``is_new`` marks a
    key with a kind of value that no earlier day had, so a day's rows never depend
    on later days. Days are counted before they are compared.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    pairs = log.select(day.alias("day"), F.explode(jsonf.key_kinds(decode_utf8("value"))).alias("pair"))
    counts = pairs.groupBy("day", "pair.key_name", "pair.kind").agg(F.count("*").alias("n_messages"))
    first = F.min("day").over(Window.partitionBy("key_name", "kind"))
    return counts.withColumn("is_new", F.col("day") == first)


def mistyped_field_audit(log: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Per field: messages with the key holding a value, and those whose value parses to null."""
    parsed = jsonf.with_parses(log, decode_utf8("value"), schema)
    shadow, record = F.col("_shadow"), F.col("_record")
    # Only messages that begin with one JSON object count; the test is part of
    # each aggregate, not a filter that Spark would push below the parses.
    is_object = shadow.isNotNull() & shadow[jsonf.CORRUPT_FIELD].isNull()
    considered = parsed
    names = [f.name for f in schema.fields]
    aggs = []
    for n in names:
        present = is_object & shadow[n].isNotNull()
        aggs.append(F.count(F.when(present, 1)).alias(f"p_{n}"))
        aggs.append(F.count(F.when(present & record[n].isNull(), 1)).alias(f"l_{n}"))
    totals = considered.agg(*aggs)
    stacked = ", ".join(f"'{n}', p_{n}, l_{n}" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (field, n_present, n_lost)")


def schema_drift_keys(log: DataFrame, known: Sequence[str] = RECORD_FIELDS, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Top-level keys outside the record schema, with the number of messages carrying each."""
    # The object test sits inside the generator rather than in a filter, so
    # Spark cannot push it (and the parses it needs) below the projection.
    shadowed = log.select(decode_utf8("value").alias("text")).select("text", jsonf.parse_as_text("text", schema).alias("_shadow"))
    is_object = F.col("_shadow").isNotNull() & F.col(f"_shadow.{jsonf.CORRUPT_FIELD}").isNull()
    keys = shadowed.select(F.explode(F.when(is_object, jsonf.top_level_keys("text"))).alias("key_name"))
    extra = keys.where(~F.col("key_name").isin(list(known)))
    return extra.groupBy("key_name").agg(F.count(F.lit(1)).alias("n_messages"))


def spelling_variants(records: DataFrame, column: str = "Make") -> DataFrame:
    """Names written in more than one way: case, outer spaces or accent composition.

    One row per spelling key with more than one spelling: the spellings, how
    many there are, and the number of records carrying the key. Records are
    first counted per distinct spelling (combined map-side, so a name held by a
    large share of records costs no more than the others); only the distinct
    spellings go through the normalising step.
    """
    spellings = records.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("name_key", spelling_key("spelling"))
    grouped = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("_n").alias("n_records"),
    )
    return grouped.where(F.size("spellings") > 1).select(
        "name_key", F.size("spellings").cast("int").alias("n_spellings"), "spellings", "n_records"
    )


def csv_encoding_report(lines: DataFrame) -> DataFrame:
    """Per file: line count, whether any byte is non-ASCII, and whether it is all valid UTF-8."""
    report = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_or(has_non_ascii("line")).alias("non_ascii"),
        F.bool_and(is_valid_utf8("line")).alias("valid_utf8"),
    )
    return report.withColumn("encoding", F.when(F.col("valid_utf8"), "UTF-8").otherwise("ISO-8859-1"))


def csv_header_report(lines: DataFrame, expected: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Per file: the header line (Latin-1), its number of names, and whether they are exactly ``expected``."""
    headers = header_lines(lines, "ISO-8859-1")
    names = csvf.header_names("header")
    match = names == F.array(*[F.lit(n) for n in expected])
    return headers.select("file_name", "header", F.size(names).cast("int").alias("n_fields"), match.alias("matches"))


def _bad_fields(fields: F.Column, schema: T.StructType) -> F.Column:
    """True for a wrong field count or a non-empty number field that is not plain."""
    bad = fields[csvf.WRONG_WIDTH].isNotNull()
    for i, f in enumerate(schema.fields):
        v = fields[f"c{i}"]
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            bad = bad | F.coalesce(v.isNotNull() & ~v.rlike(csvf.INTEGER_TEXT), F.lit(False))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
            bad = bad | F.coalesce(v.isNotNull() & ~v.rlike(csvf.DECIMAL_TEXT), F.lit(False))
    return bad


def tag_csv_lines(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Every data line with ``quality`` (good or quarantine), its typed fields and, when bad, its text.

    A line is bad with a field count other than the schema's, or a non-empty
    integer field that is not an optional minus and digits, or a non-empty
    decimal field that is not digits with at most one point. Bad lines keep
    their position and text decoded as UTF-8.
    """
    width = len(schema.fields)
    split = data_lines(lines, "UTF-8").select(
        "file_name", "line_no", "text", csvf.split_line("text", width).alias("_f")
    )
    tagged = split.withColumn("_bad", _bad_fields(F.col("_f"), schema))
    good = ~F.col("_bad")
    return tagged.select(
        "file_name",
        "line_no",
        F.when(~good, F.col("text")).alias("text"),
        *[F.when(good, csvf.plain_value(F.col(f"_f.c{i}"), f)).alias(f.name) for i, f in enumerate(schema.fields)],
        F.when(good, "good").otherwise("quarantine").alias("quality"),
    )


def write_split_csv_lines(lines: DataFrame, path: str, schema: T.StructType = RECORD_SCHEMA) -> tuple[str, str]:
    """Write clean lines as typed rows and bad lines to a quarantine, in one pass.

    Returns the folders of the typed rows and of the quarantine.
    """
    tag_csv_lines(lines, schema).write.partitionBy("quality").parquet(path)
    return f"{path}/quality=good", f"{path}/quality=quarantine"


def read_csv_quarantine(spark, folder: str) -> DataFrame:
    """The bad lines written by ``write_split_csv_lines``."""
    return spark.read.parquet(folder).select("file_name", "line_no", "text")


def read_csv_clean(spark, folder: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """The typed rows written by ``write_split_csv_lines``."""
    return spark.read.parquet(folder).select(*[f.name for f in schema.fields])
