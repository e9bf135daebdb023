"""Lenient typing of exported text, path dates and JSON feed records.

Every function returns a Column built from Spark SQL built-ins, so the work
stays in whole-stage generated code and never fails a job on dirty input:
values that cannot be typed become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import MISSING_LABEL

# Integer text: optional spaces, optional sign, digits, optional '.' and
# digits, optional spaces. Group 1 is the integer part.
INT_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

# Decimal text with '.' as separator: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding spaces.
FLOAT_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"

# What nearly all numbers look like; told without capturing groups, which are slow.
PLAIN_INT = r"\A[0-9]{1,9}\z"
PLAIN_FLOAT = r"\A[0-9]{1,9}(\.[0-9]{1,9})?\z"

# The last yyyy/MM/dd folders directly above a file name.
PATH_DATE = r"/(\d{4})/(\d{2})/(\d{2})/[^/]+$"
PATH_DATE_FOLDERS = r"/(\d{4}/\d{2}/\d{2})/[^/]+$"

WHITE_SPACE = " \t\n\x0b\f\r"

# Release dates accepted as dates: yyyy-MM-dd, yyyy-MM or a bare year.
RELEASE_DATE_TEXT = r"^\d{4}(-\d{2}(-\d{2})?)?$"


def lenient_int(c: Column | str) -> Column:
    """Integer part of integer-like text; null for anything else or overflow."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, INT_TEXT, 1)
    return _number(c, PLAIN_INT, digits).try_cast("int")


def lenient_float(c: Column | str) -> Column:
    """32-bit float of decimal text using '.'; null for anything else ('8,5')."""
    c = F.col(c) if isinstance(c, str) else c
    number = F.regexp_extract(c, FLOAT_TEXT, 1)
    return _number(c, PLAIN_FLOAT, number).try_cast("float")


def _number(c: Column, plain: str, number: Column) -> Column:
    """The text to cast; null without a number, as casting text that is none is slow."""
    return F.when(c == F.lit("\\N"), F.lit(None)).when(c.rlike(plain), c).when(number != "", number)


def int_text_failure(c: Column | str) -> Column:
    """True when integer text is present (not null, not '\\N') but cannot be typed."""
    c = F.col(c) if isinstance(c, str) else c
    present = c.isNotNull() & (c != F.lit("\\N"))
    return present & lenient_int(c).isNull()


def float_text_failure(c: Column | str) -> Column:
    """True when decimal text is present (not null, not '\\N') but cannot be typed."""
    c = F.col(c) if isinstance(c, str) else c
    present = c.isNotNull() & (c != F.lit("\\N"))
    return present & lenient_float(c).isNull()


def release_year(c: Column | str) -> Column:
    """Year of a release date given as yyyy-MM-dd, yyyy-MM or yyyy; else null."""
    c = F.col(c) if isinstance(c, str) else c
    valid = F.when(c.rlike(RELEASE_DATE_TEXT), c).try_cast("date")
    return F.year(valid)


def path_date_part(c: Column | str, part: int) -> Column:
    """Year (1), month (2) or day (3) folder text above the file name, or null."""
    c = F.col(c) if isinstance(c, str) else c
    value = F.regexp_extract(c, PATH_DATE, part)
    return F.when(value != "", value)


def path_date(c: Column | str) -> Column:
    """Date of the yyyy/MM/dd folders above the file name; null if none or invalid."""
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.regexp_extract(c, PATH_DATE_FOLDERS, 1), F.lit("/"), F.lit("-")).try_cast("date")


def path_genre(c: Column | str) -> Column:
    """The folder after 'JSON/' in a landed feed path, or null."""
    c = F.col(c) if isinstance(c, str) else c
    value = F.regexp_extract(c, r"JSON/([^/]+)", 1)
    return F.when(value != "", value)


def decode_gender(code: Column | str) -> Column:
    """Gender code of the metadata service as the star's label."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code == 1, "actress").when(code == 2, "actor").otherwise(MISSING_LABEL)


CAST_MEMBER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("character", T.StringType()),
        T.StructField("gender", T.LongType()),
    ]
)

FILM_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("genre_main", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("cast", T.ArrayType(CAST_MEMBER)),
    ]
)
"""One film record of a landed JSON batch."""

RECORD_FIELDS = [f.name for f in FILM_RECORD.fields]

def parse_batch(value: Column | str) -> Column:
    """Parse a landed line as an array of film records.

    Null when the line is not one complete JSON array or object: truncated
    lines and fragments of pretty-printed files. A bare object is a batch of
    one; a null element is a record whose fields are all null; a field of the
    wrong JSON type is null while the record's other fields are kept.
    """
    value = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(value, T.ArrayType(FILM_RECORD))
    return F.when(is_document(value), parsed)


def is_document(value: Column | str) -> Column:
    """True when the text is exactly one complete JSON array or object.

    Text that only begins and ends like one, such as two arrays on a line, is
    told apart by reading it as the single element of an outer array.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = F.btrim(value, F.lit(WHITE_SPACE))
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    framed = ((first == "[") & (last == "]")) | ((first == "{") & (last == "}"))
    outer = F.concat(F.lit("["), value, F.lit("]"))
    # Counting copies no elements, but it accepts raw control characters and may give up where reading does not.
    counted = F.when(value.rlike(r"\A[^\x00-\x1F]*+\z"), F.json_array_length(outer))
    elements = F.coalesce(counted, F.array_size(F.from_json(outer, T.ArrayType(T.StringType()))))
    return framed & (F.coalesce(elements, F.lit(0)) == 1)
