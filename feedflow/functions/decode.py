"""Column expressions that turn topic bytes into message fields and back.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedflow.schemas import MESSAGE, MESSAGE_FIELDS

# Standard JSON only: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL = "_seal"

# Accepted publication times: a date, or a date and time with an optional
# fraction and an optional zone (Z or +HH:MM / -HH:MM). Groups: date, time,
# first three fraction digits, zone.
PUBLISHED_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,3})\d*)?(Z|[+-]\d{2}:\d{2})?)?\z"


def value_to_string(value: Column) -> Column:
    """Topic bytes as text; the bytes are kept as they are, valid UTF-8 or not."""
    return value.cast("string")


def readable_value(value: Column) -> Column:
    """Topic bytes as text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_objects(text: Column, fields: T.StructType) -> Column:
    """Parse `text` as the first element of an array that ends with a seal made from the text.

    The JSON reader stops after the first complete value. Only if the text is
    exactly one value does the array hold two elements, the seal last.
    """
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{_SEAL}":"'), F.md5(text), F.lit('"}]'))
    element = T.StructType([*fields.fields, T.StructField(_SEAL, T.StringType())])
    return F.from_json(sealed, T.ArrayType(element), STRICT_JSON)


def is_json_object(text: Column, objects: Column) -> Column:
    """Whether `text` is one JSON object, given what `json_objects` made of it."""
    return F.coalesce(
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & (F.size(objects) == 2)
        & (F.get(objects, F.lit(1)).getField(_SEAL) == F.md5(text)),
        F.lit(False),
    )


def as_written(field: Column, name: str, text: Column) -> Column:
    """A field's value with the digits it was written with.

    The JSON reader gives a decimal number as a double prints (1.10 as 1.1).
    Numbers within an object or array are left as it gives them.
    """
    numbers = F.regexp_extract_all(text, F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+0-9.eE]*)'), F.lit(1))
    equal = F.filter(numbers, lambda n: n.try_cast("double") == field.try_cast("double"))
    return F.when(field.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), F.coalesce(F.get(equal, F.size(equal) - 1), field)).otherwise(field)


def json_document(value: Column) -> Column:
    """Topic bytes parsed once against the message schema, for `message_from_document`."""
    return json_objects(value.cast("string"), MESSAGE)


def message_from_document(value: Column, document: Column) -> Column:
    """A struct of the six message fields plus `parsed`, from bytes and their already parsed document.

    `parsed` is true only for valid UTF-8 that holds one JSON object. Keys match
    case-sensitively, missing keys and JSON nulls give null, non-string values
    give their compact JSON text, and extra keys are ignored. When `parsed` is
    false every field is null.
    """
    text = value.cast("string")
    parsed = F.coalesce(F.is_valid_utf8(text), F.lit(False)) & is_json_object(text, document)
    message = F.get(document, F.lit(0))
    fields = [F.when(parsed, as_written(message.getField(name), name, text)).alias(name) for name in MESSAGE_FIELDS]
    return F.struct(parsed.alias("parsed"), *fields)


def decode_message(value: Column) -> Column:
    """Decode topic bytes in one expression; see `message_from_document`."""
    return message_from_document(value, json_document(value))


def parse_published(text: Column) -> Column:
    """Parse a publication time to a UTC timestamp at millisecond precision.

    Accepts `YYYY-MM-DD` or `YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM]`; no zone
    means UTC and fractions are truncated to milliseconds. Anything else,
    impossible dates included, gives null instead of an error.
    """
    ok = text.rlike(PUBLISHED_PATTERN)
    date = F.regexp_extract(text, PUBLISHED_PATTERN, 1)
    clock = F.regexp_extract(text, PUBLISHED_PATTERN, 2)
    fraction = F.regexp_extract(text, PUBLISHED_PATTERN, 3)
    zone = F.regexp_extract(text, PUBLISHED_PATTERN, 4)
    normalized = F.concat(
        date,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(fraction == "", F.lit("")).otherwise(F.concat(F.lit("."), fraction)),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(ok, F.try_to_timestamp(normalized))


# The date form of mail headers: day name (not checked), day, month, year, time and zone.
MAIL_DATE_PATTERN = r"^[A-Za-z]+, (\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4}) (\d{2}:\d{2}:\d{2}) (?:GMT|([+-]\d{2})(\d{2}))\z"
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def parse_mail_date(text: Column) -> Column:
    """Parse a time such as `Tue, 03 Mar 2026 09:05:00 GMT`, with GMT or a zone +HHMM; anything else gives null."""
    day, month, year, clock, hours, minutes = (F.regexp_extract(text, MAIL_DATE_PATTERN, n) for n in range(1, 7))
    number = ((F.instr(F.lit(MONTHS), month) + 2) / 3).cast("int")
    date = F.concat_ws("-", year, F.lpad(number.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    zone = F.when(hours == "", F.lit("Z")).otherwise(F.concat(hours, F.lit(":"), minutes))
    return F.when(text.rlike(MAIL_DATE_PATTERN), parse_published(F.concat(date, F.lit("T"), clock, zone)))


def encode_message(*fields: Column) -> Column:
    """Serialize message fields to UTF-8 JSON bytes, writing nulls as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
