"""Message payloads: UTF-8 bytes in, text out.

All functions but ``spelling_key`` are JVM-side column expressions, so they
stay inside whole-stage code generation; all apply unchanged to batch and
streaming frames.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The line prefix that the console clients print before each message ("received message: ").
CLIENT_PREFIX = "Alınan mesaj: "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a string, with no byte-order mark and no normalisation."""
    return F.encode(_col(text), "UTF-8")


def decode_utf8(payload: Column | str) -> Column:
    """Decode UTF-8, replacing each maximal invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def decode_utf8_strict(payload: Column | str) -> Column:
    """Decode UTF-8 and fail the query on the first payload that is not valid UTF-8."""
    return F.validate_utf8(_col(payload).cast("string"))


def is_valid_utf8(payload: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; overlong forms and surrogates are not."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def decode_latin1(payload: Column | str) -> Column:
    """Decode ISO-8859-1, where every byte is one character."""
    return F.decode(_col(payload), "ISO-8859-1")


def decode_text(payload: Column | str, encoding: str = "UTF-8") -> Column:
    """Decode with the named charset; UTF-8 repairs invalid bytes with U+FFFD."""
    enc = encoding.upper().replace("_", "-")
    if enc in ("UTF-8", "UTF8"):
        return decode_utf8(payload)
    if enc in ("ISO-8859-1", "LATIN-1", "LATIN1"):
        return decode_latin1(payload)
    return F.decode(_col(payload), encoding)


def has_non_ascii(payload: Column | str) -> Column:
    """True when any byte is 0x80 or above."""
    return decode_latin1(payload).rlike("[\\x{80}-\\x{FF}]")


def spelling_key(text: Column | str) -> Column:
    """A key that equal names share whatever their case, outer spaces or accent composition.

    Spark has no Unicode normalisation function, so this one step is an
    Arrow-batched pandas UDF: NFC composition, case folding and trimming.
    """

    # Defined here so that it travels to the Python workers by value.
    def keys(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: unicodedata.normalize("NFC", s).casefold().strip(), na_action="ignore")

    return F.pandas_udf(keys, "string")(_col(text))


def plain_name(text: Column | str) -> Column:
    """A name in composed Unicode form and lower case, with single spaces and none at its ends."""

    # Defined here so that it travels to the Python workers by value.
    def compose(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: " ".join(unicodedata.normalize("NFC", s).lower().split()), na_action="ignore")

    return F.pandas_udf(compose, "string")(_col(text))


def format_message(payload: Column | str, prefix: str = CLIENT_PREFIX, strict: bool = False) -> Column:
    """The prefix followed by the decoded payload, as the console clients print it.

    A null payload gives a null line; strict decoding fails on invalid UTF-8.
    """
    text = decode_utf8_strict(payload) if strict else decode_utf8(payload)
    return F.concat(F.lit(prefix), text)
