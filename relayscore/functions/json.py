"""JSON records inside message payloads.

Parsing follows one rule everywhere (the "record rule"): keys match exactly,
unknown keys are ignored, missing keys and JSON null give null, and a value of
the wrong kind nulls only its own field. Integer fields take JSON integers
within their range; float fields take JSON numbers and the bare tokens NaN and
Infinity, but not strings; string fields take strings, and any other value as
its JSON text. Text that does not begin with one complete JSON object gives a
record of nulls; text after a first complete object is ignored.

Spark's ``from_json`` implements almost all of this natively. The one gap is
that it reads the strings "NaN" and "Infinity" into float fields; a second,
all-string parse of the same text (evaluated only for rows that need it) tells
those apart from the bare tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.schema import RECORD_SCHEMA

CORRUPT_FIELD = "_corrupt_record"

# JSON strings have double quotes only.
_STRICT = {"allowSingleQuotes": "false"}

# Timestamps keep their microseconds through a round trip.
_TS_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_to_json(*columns: Column | str) -> Column:
    """One JSON object per row: keys in column order and nulls written out."""
    cols = [_col(c) for c in columns]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false", **_TS_FORMATS})


def frame_to_json(df: DataFrame) -> Column:
    """``row_to_json`` over every column of a frame."""
    return row_to_json(*[F.col(f"`{c}`") for c in df.columns])


def _text_schema(schema: T.StructType) -> T.StructType:
    """Every field read as its raw JSON text, plus the corrupt-record column."""
    fields = [T.StructField(f.name, T.StringType(), True) for f in schema.fields]
    return T.StructType(fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def parse_as_text(text: Column | str, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Parse each field as text. Any JSON value of a present key is non-null here,
    and the corrupt-record field is set when the text is not one JSON object."""
    return F.from_json(_col(text), _text_schema(schema), {**_STRICT, "columnNameOfCorruptRecord": CORRUPT_FIELD})


def parse_typed(text: Column | str, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """Spark's own reading of the text against ``schema``."""
    return F.from_json(_col(text), schema, {**_STRICT, **_TS_FORMATS})


def record_from(typed: Column, shadow: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """The record rule from the typed and the all-text parse of the same text.

    A JSON string in a float or double field gives null, as for any other
    mistyped value: bare NaN/Infinity tokens come back quoted from the text
    parse and overflowing numbers start with a digit, while strings do neither.
    """
    record = typed
    for f in schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            value, raw = typed[f.name], shadow[f.name]
            non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            from_number = raw.startswith('"') | raw.rlike("^[-+]?[0-9.]")
            record = record.withField(f.name, F.when(non_finite & ~from_number, F.lit(None).cast(f.dataType)).otherwise(value))
    return record


def parse_record(text: Column | str, schema: T.StructType = RECORD_SCHEMA, strict_floats: bool = True) -> Column:
    """The record rule: a struct of ``schema``'s fields parsed from JSON text.

    With ``strict_floats`` a JSON string in a float or double field gives null.
    Without it Spark's reading of the strings "NaN" and "Infinity" is kept,
    which is what a writer that quotes non-finite numbers (Spark's own
    ``to_json``) needs for a round trip. The all-text parse is only evaluated
    for rows whose float field came out NaN or infinite.
    """
    text = _col(text)
    typed = parse_typed(text, schema)
    if not strict_floats or not any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in schema.fields):
        return typed
    return record_from(typed, parse_as_text(text, schema), schema)


def parse_frame(
    df: DataFrame, text: Column, schema: T.StructType = RECORD_SCHEMA, keep: Sequence[str] = (), strict_floats: bool = True
) -> DataFrame:
    """``keep`` plus ``schema``'s fields, read from ``text`` by the record rule.

    The typed parse is a column of its own projection, so it runs once per row
    however many fields are taken from it; the all-text parse runs only for
    rows whose float field came out NaN or infinite.
    """
    kept = [F.col(k) for k in keep]
    base = df.select(*kept, text.alias("_text"))
    typed = base.select(*kept, "_text", parse_typed("_text", schema).alias("_typed"))
    floats = any(isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in schema.fields)
    record = record_from(F.col("_typed"), parse_as_text("_text", schema), schema) if strict_floats and floats else F.col("_typed")
    return typed.select(*kept, *record_columns(record, schema))


def with_parses(df: DataFrame, text: Column, schema: T.StructType = RECORD_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` plus ``_text``, ``_shadow`` (all-text parse) and ``_record`` (record rule).

    Each parse runs once per row: the parses are columns of their own
    projection, which Spark does not inline into expressions that use them
    several times.
    """
    base = df.select(*[F.col(k) for k in keep], text.alias("_text"))
    parsed = base.select(
        *[F.col(k) for k in keep], "_text", parse_as_text("_text", schema).alias("_shadow"), parse_typed("_text", schema).alias("_typed")
    )
    return parsed.select(*[F.col(k) for k in keep], "_text", "_shadow", record_from(F.col("_typed"), F.col("_shadow"), schema).alias("_record"))


def malformed_from(text: Column, shadow: Column) -> Column:
    """True when non-empty text did not begin with one complete JSON object."""
    return (F.length(text) > 0) & (shadow.isNull() | shadow[CORRUPT_FIELD].isNotNull())


def lost_from(record: Column, shadow: Column, names: Sequence[str]) -> Column:
    """Names of fields present with a non-null value that the record rule read as null."""
    flags = [F.when(shadow[n].isNotNull() & record[n].isNull(), F.lit(n)) for n in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def checked_fields(schema: T.StructType) -> list[str]:
    """Fields whose values can be of the wrong kind; strings accept any JSON value."""
    return [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]


def record_columns(record: Column, schema: T.StructType = RECORD_SCHEMA) -> list[Column]:
    """The struct's fields as top-level columns, in order."""
    return [record[f.name].alias(f.name) for f in schema.fields]


def is_malformed(text: Column | str, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """True when non-empty text does not begin with one complete JSON object
    (junk, truncated text, an array, a bare literal, only white space)."""
    text = _col(text)
    return malformed_from(text, parse_as_text(text, schema))


def begins_with_object(text: Column | str, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """True when the text begins with one complete JSON object."""
    shadow = parse_as_text(_col(text), schema)
    return shadow.isNotNull() & shadow[CORRUPT_FIELD].isNull()


def is_corrupt(text: Column | str, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """True for malformed text, or when a non-string field holds a value of the wrong kind."""
    text = _col(text)
    shadow = parse_as_text(text, schema)
    record = record_from(parse_typed(text, schema), shadow, schema)
    return corrupt_from(text, shadow, record, schema)


def corrupt_from(text: Column, shadow: Column, record: Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    mistyped = F.size(lost_from(record, shadow, checked_fields(schema))) > 0
    return F.coalesce(malformed_from(text, shadow) | mistyped, F.lit(False))


def top_level_keys(text: Column | str) -> Column:
    """Distinct top-level key names of the first JSON object, escapes resolved."""
    return F.array_distinct(F.map_keys(F.from_json(_col(text), "map<string,string>", _STRICT)))


# From where the last match ended: all text and keys up to a string value, then that string.
_NEXT_STRING = r'(?s)\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"\s*+:)*+)"((?:[^"\\]++|\\.)*+)"'
MARK = "~"


def mark_strings(text: Column | str) -> Column:
    """The JSON text with ``MARK`` put before the content of every string value.

    Spark reads a string and a number into a text field alike; in marked text they
    stay apart: the string ``"5"`` is read as ``~5``, the number as ``5``. Keys
    and all other values are left as they are.
    """
    return F.regexp_replace(_col(text), _NEXT_STRING, f'$1"{MARK}$2"')


def key_kinds(text: Column | str) -> Column:
    """Distinct pairs (key_name, kind) of the JSON object that the text begins with; null without one.

    Kinds are null, boolean, integer (a number without fraction or exponent),
    decimal (any other number, NaN and infinities), string, array and object.
    """
    entries = F.map_entries(F.from_json(mark_strings(text), "map<string,string>", _STRICT))

    def pair(entry: Column) -> Column:
        value = entry["value"]
        kind = (
            F.when(value.isNull(), "null")
            .when(value.startswith(MARK), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike("^-?[0-9]+$"), "integer")
            .otherwise("decimal")
        )
        return F.struct(entry["key"].alias("key_name"), kind.alias("kind"))

    return F.array_distinct(F.transform(entries, pair))


def element_texts(text: Column | str) -> Column:
    """An array's elements as structs of their text, plain and with marked strings; null for those that are no objects."""
    plain, marked = (F.from_json(t, "array<string>", _STRICT) for t in (_col(text), mark_strings(text)))
    both = F.arrays_zip(plain.alias("plain"), marked.alias("marked"))
    return F.transform(both, lambda e: F.when(e["marked"].startswith("{"), e))


def _element_record(element: Column, schema: T.StructType) -> Column:
    """The record of one of the ``element_texts``.

    Taking an element out of its array puts quotes around a bare NaN. In marked
    text a string never looks like that, so numbers are read from there.
    """
    record, numbers = parse_typed(element["plain"], schema), parse_typed(element["marked"], schema)
    for f in schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            record = record.withField(f.name, numbers[f.name])
    return record


def json_documents(
    df: DataFrame,
    text: Column | str,
    schema: T.StructType = RECORD_SCHEMA,
    keep: Sequence[str] = (),
    item: str = "item",
) -> DataFrame:
    """Zero or more records per message.

    Null and empty text give no rows. A JSON array gives one row per element,
    numbered from 0 in ``item``, each element read by the record rule (an
    element that is not an object gives nulls). Any other text gives one row,
    item 0, read by the record rule.

    Arrays of objects are read element by element with typed and all-text
    parses of the whole array, exactly as single objects are. An array that
    mixes objects with other values is read as element texts instead.
    """
    text = _col(text)
    kept = [F.col(k) for k in keep]
    plain = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    base = df.where(text.isNotNull() & (F.length(text) > 0)).select(*kept, text.alias("_text"))
    bracket = F.col("_text").rlike("^\\s*\\[")
    arrays = base.select(
        *kept,
        "_text",
        F.when(bracket, F.from_json("_text", T.ArrayType(schema), {**_STRICT, **_TS_FORMATS})).alias("_typed_arr"),
        F.when(bracket, F.from_json("_text", T.ArrayType(plain), _STRICT)).alias("_shadow_arr"),
    )
    mixed = arrays.select(
        *kept,
        "_text",
        "_typed_arr",
        "_shadow_arr",
        F.when(bracket & F.col("_typed_arr").isNull(), element_texts("_text")).alias("_text_arr"),
    )
    single = mixed.select(
        *kept,
        "_text",
        "_typed_arr",
        "_shadow_arr",
        "_text_arr",
        F.when(F.col("_typed_arr").isNull() & F.col("_text_arr").isNull(), parse_typed("_text", schema)).alias("_typed"),
    )
    records = (
        F.when(
            F.col("_typed_arr").isNotNull(),
            F.transform(F.arrays_zip("_typed_arr", "_shadow_arr"), lambda z: record_from(z["_typed_arr"], z["_shadow_arr"], schema)),
        )
        .when(
            F.col("_text_arr").isNotNull(),
            F.transform("_text_arr", lambda e: _element_record(e, schema)),
        )
        .otherwise(F.array(record_from(F.col("_typed"), parse_as_text("_text", schema), schema)))
    )
    exploded = single.select(*kept, F.posexplode(records).alias(item, "_record"))
    return exploded.select(*kept, F.col(item).cast("int").alias(item), *record_columns(F.col("_record"), schema))
