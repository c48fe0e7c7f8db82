r"""Exported vector text lines: splitting, validation and record extraction.

A line reads ``id TAB v1,v2,... TAB tag [TAB more fields]``. The rules are:

* Trailing TABs are stripped, then the line splits on TAB. Lines with fewer
  than three fields are *short* and silently dropped.
* Field 1 is the id, exactly as written (an empty id is kept).
* Field 3, the tag, must be an optional sign followed by decimal digits of
  any script that fits in 32 bits; otherwise the line is *bad_tag*.
* Field 2, less trailing commas, splits on commas into tokens which, trimmed
  of white space, must each read as a decimal or exponent number, ``NaN`` or
  ``Infinity`` with an optional sign; otherwise the line is *bad_vector*.

Patterns end in ``\z`` (not ``$``), because Java's ``$`` also matches before
a final line terminator and would accept a tag such as ``"3\r"``.

Everything here is a native column expression, so validation runs in
whole-stage code generation next to the scan and is never pruned away.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One vector token: signed decimal or exponent number, NaN or Infinity.
# Quantifiers are possessive: the grammar has no ambiguity to backtrack over,
# and Java's regex engine then keeps no state per repeated token.
NUMBER_TOKEN = r"[+-]?+(?:NaN|Infinity|(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
# A whole vector text after trailing commas are removed.
VECTOR_TEXT = rf"^\s*+{NUMBER_TOKEN}\s*+(?:,\s*+{NUMBER_TOKEN}\s*+)*+\z"
# The same grammar for engines without possessive quantifiers (RE2).
NUMBER_TOKEN_RE2 = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
VECTOR_TEXT_RE2 = rf"^\s*{NUMBER_TOKEN_RE2}\s*(?:,\s*{NUMBER_TOKEN_RE2}\s*)*$"
# An integer tag once its digits are mapped to ASCII.
ASCII_INTEGER = r"^[+-]?[0-9]+\z"

SHORT = "short"
BAD_TAG = "bad_tag"
BAD_VECTOR = "bad_vector"


@functools.cache
def _unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, derived
    from the Unicode character database."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def fields_of(line: Column) -> Column:
    """Splits a line on TAB after removing trailing TABs."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t", -1)


def field_count(fields: Column) -> Column:
    return F.coalesce(F.size(fields), F.lit(0))


def parse_tag(tag_text: Column) -> Column:
    """The tag as INT, or NULL when it is not a 32-bit integer."""
    src, dst = _unicode_digit_table()
    # Nearly all tags are ASCII and need no look-up of their digits.
    ascii_tag = F.when(tag_text.rlike(r"^[\x00-\x7F]*+\z"), tag_text).otherwise(F.translate(tag_text, src, dst))
    return F.when(ascii_tag.rlike(ASCII_INTEGER), ascii_tag.try_cast("int"))


def strip_trailing_commas(vector_text: Column) -> Column:
    return F.rtrim(vector_text, F.lit(","))


def vector_text_ok(vector_text: Column) -> Column:
    """True when every comma-separated token reads as a number."""
    return F.coalesce(strip_trailing_commas(vector_text).rlike(VECTOR_TEXT), F.lit(False))


def parse_vector_text(vector_text: Column) -> Column:
    """Parses a valid vector text into ARRAY<DOUBLE>; NULL when invalid.

    The text is checked by :data:`VECTOR_TEXT` first; the split is then a
    plain comma split and the cast trims white space around each token.
    NaN and infinities are kept as such.
    """
    return F.when(vector_text_ok(vector_text), split_vector_text(vector_text))


def split_vector_text(vector_text: Column) -> Column:
    """The parse of a vector text already known to be valid.

    Uses ``try_cast``: Catalyst may evaluate a projection before a filter
    placed under it, so an invalid text must yield NULLs, not an error.
    """
    return F.split(strip_trailing_commas(vector_text), ",", -1).try_cast("array<double>")


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``id``, ``vector_text``, ``tag``, ``n_fields`` and ``reason``.

    ``reason`` is NULL for a line the ingest keeps, else ``short``,
    ``bad_tag`` or ``bad_vector`` (checked in that order).
    """
    fields = fields_of(F.col(line_col))
    df = lines.withColumn("_fields", fields)
    n = field_count(F.col("_fields"))
    df = (
        df.withColumn("n_fields", n)
        .withColumn("id", F.get(F.col("_fields"), 0))
        .withColumn("vector_text", F.get(F.col("_fields"), 1))
        .withColumn("tag", parse_tag(F.get(F.col("_fields"), 2)))
        .drop("_fields")
    )
    reason = (
        F.when(F.col("n_fields") < 3, F.lit(SHORT))
        .when(F.col("tag").isNull(), F.lit(BAD_TAG))
        .when(~vector_text_ok(F.col("vector_text")), F.lit(BAD_VECTOR))
    )
    return df.withColumn("reason", reason)


def filter_malformed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keeps rows whose line has at least three fields; nothing else checked."""
    return lines.where(field_count(fields_of(F.col(line_col))) >= 3)


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows with at least three fields and an integer tag, projected to
    ``id``, ``vector_text`` and ``tag``; not deduplicated."""
    fields = fields_of(F.col(line_col))
    df = lines.select(fields.alias("_f"))
    df = df.where(field_count(F.col("_f")) >= 3).select(
        F.get(F.col("_f"), 0).alias("id"),
        F.get(F.col("_f"), 1).alias("vector_text"),
        parse_tag(F.get(F.col("_f"), 2)).alias("tag"),
    )
    return df.where(F.col("tag").isNotNull())


def _fail_on_bad(df: DataFrame) -> DataFrame:
    """Turns any bad line into a job failure, inside a column that is kept."""
    bad = F.col("tag").isNull() | ~vector_text_ok(F.col("vector_text"))
    message = F.concat(F.lit("unparseable vector line, id="), F.coalesce(F.col("id"), F.lit("")))
    return df.withColumn(
        "vector_text", F.when(bad, F.raise_error(message)).otherwise(F.col("vector_text"))
    )


def dedup_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct ``(id, vector_text)`` among lines with at least three fields
    and an integer tag. Vector tokens are not checked; comparison is exact."""
    return parse_records(lines, line_col).select("id", "vector_text").distinct()


def ingest_records(
    lines: DataFrame,
    line_col: str = "line",
    on_error: str = "drop",
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct records ``(id, vector_text, vector)`` from raw lines.

    Short lines are dropped. Bad lines are left out with ``on_error='drop'``
    and fail the job with ``on_error='fail'``. Deduplication is on the id and
    the vector text as written and runs before the vectors are parsed, so a
    repeated record is parsed once. ``extra_keys`` are columns of ``lines``
    added to the deduplication key (for example ``day``).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    fields = fields_of(F.col(line_col))
    df = lines.select(*extra_keys, fields.alias("_f"))
    df = df.where(field_count(F.col("_f")) >= 3).select(
        *extra_keys,
        F.get(F.col("_f"), 0).alias("id"),
        F.get(F.col("_f"), 1).alias("vector_text"),
        parse_tag(F.get(F.col("_f"), 2)).alias("tag"),
    )
    if on_error == "fail":
        df = _fail_on_bad(df)
    else:
        df = df.where(F.col("tag").isNotNull())
    records = df.select(*extra_keys, "id", "vector_text").distinct()
    records = records.where(vector_text_ok(F.col("vector_text")))
    return records.withColumn("vector", split_vector_text(F.col("vector_text")))


def kept_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines the ingest keeps, before deduplication, as ``id``,
    ``vector_text`` and the ``keep`` columns; repeated rows stay repeated."""
    fields = fields_of(F.col(line_col))
    df = lines.select(*keep, fields.alias("_f"))
    df = df.where(field_count(F.col("_f")) >= 3).select(
        *keep,
        F.get(F.col("_f"), 0).alias("id"),
        F.get(F.col("_f"), 1).alias("vector_text"),
        parse_tag(F.get(F.col("_f"), 2)).alias("tag"),
    )
    return df.where(F.col("tag").isNotNull() & vector_text_ok(F.col("vector_text"))).drop("tag")


def quarantine(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("day", "batch")) -> DataFrame:
    """Every row the ingest rejects, with its ``reason``; repeats stay."""
    df = classify(lines.select(line_col, *keep), line_col)
    return df.where(F.col("reason").isNotNull()).select(line_col, *keep, "reason")


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads exported text files as one ``line`` per row.

    Uses the text reader (not CSV), so empty and missing fields stay apart.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")
