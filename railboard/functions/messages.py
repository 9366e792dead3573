"""Column expressions for slot messages.

A slot message's value is UTF-8 text: one record ``station,entries,exits``
per station, each ending in ``\\n``, in route order. Records are numbered from
1 in the order they appear; the number is the station's id in the snapshot.

Decoding works on whole arrays so that it needs neither a shuffle nor an
analytic window, and is identical in batch and in streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a message key: the slot start, naive, on the readings' clock.
KEY_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Decimal numbers only; a cast alone would also take 5d, 0x1p3, NaN and Infinity.
_NUMBER_REGEX = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_KEY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_slot_key(key: Column | str) -> Column:
    """Slot start written in a message key, read as UTC; NULL if absent or malformed."""
    text = _col(key).cast("string")
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(KEY_PATTERN + "X"))
    return F.when(text.rlike(_KEY_REGEX), parsed)


def parse_number(text: Column) -> Column:
    """A decimal number as a double; NULL for any other text."""
    return F.when(text.rlike(_NUMBER_REGEX), text.try_cast("double"))


def record_text(value: Column | str) -> Column:
    """The records of a payload: its UTF-8 text split at every newline."""
    return F.split(_col(value).cast("string"), "\n")


def decode_records(value: Column | str) -> Column:
    """Numbered records of a payload that hold a comma.

    Returns ``array<struct<id, record, station, entries, exits, fields>>``;
    ``entries`` and ``exits`` are NULL where the 2nd or 3rd field is missing or
    not a number. Records without a comma (blank lines, the empty text after
    the final newline) are skipped but keep their number. A NULL value gives
    NULL, an empty value an empty array.
    """
    numbered = F.transform(
        record_text(value),
        lambda rec, i: F.when(
            F.instr(rec, ",") > 0,
            F.struct((i + 1).cast("int").alias("id"), rec.alias("record"), F.split(rec, ",").alias("parts")),
        ),
    )
    return F.transform(
        F.filter(numbered, lambda r: r.isNotNull()),
        lambda r: F.struct(
            r["id"].alias("id"),
            r["record"].alias("record"),
            F.get(r["parts"], 0).alias("station"),
            parse_number(F.get(r["parts"], 1)).alias("entries"),
            parse_number(F.get(r["parts"], 2)).alias("exits"),
            F.size(r["parts"]).alias("fields"),
        ),
    )


def _is_valid(r: Column) -> Column:
    return (r["fields"] >= 3) & r["entries"].isNotNull() & r["exits"].isNotNull()


def valid_records(decoded: Column | str) -> Column:
    """``array<struct<id, station, entries, exits>>`` of the records that decode, by id."""
    return F.transform(
        F.filter(_col(decoded), _is_valid),
        lambda r: F.struct(r["id"].alias("id"), r["station"].alias("station"),
                           r["entries"].alias("entries"), r["exits"].alias("exits")),
    )


def rejected_records(decoded: Column | str) -> Column:
    """``array<struct<id, record, reason>>`` of records with a comma that do not decode.

    ``reason`` is ``too_few_fields`` below three comma-separated fields, else ``bad_number``.
    """
    return F.transform(
        F.filter(_col(decoded), lambda r: ~_is_valid(r)),
        lambda r: F.struct(
            r["id"].alias("id"),
            r["record"].alias("record"),
            F.when(r["fields"] < 3, F.lit("too_few_fields")).otherwise(F.lit("bad_number")).alias("reason"),
        ),
    )


def encode_measure(measure: Column | str) -> Column:
    """Print a whole-number measure as a double with one decimal, 5 as ``5.0``."""
    return F.concat(_col(measure).cast("bigint").cast("string"), F.lit(".0"))
