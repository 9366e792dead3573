"""The advert price formulas.

For a station with entries ``e`` and exits ``x`` whose neighbourhood (itself and
up to ``radius`` numbered stations either side in the same snapshot) sums to
``Se`` entries and ``Sx`` exits:

* in-coach price  = ``e*e/Se``, NULL when ``Se`` is 0;
* billboard price = ``e*e/Se + (x*x/Sx)/2``, NULL when ``Se`` or ``Sx`` is 0.

Each price is rounded once, half away from zero, to ``digits`` decimals.
A variant used for the appended price history scales each term by ten and does
not round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stations either side of a station that share its neighbourhood sums.
NEIGHBOUR_RADIUS = 2
# Decimals kept by the published prices.
PRICE_DIGITS = 2
# The exits term of the billboard price is divided by this.
EXIT_DIVISOR = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _term(v: Column, scale: float) -> Column:
    return v * v if scale == 1 else (F.lit(float(scale)) * v) * v


def _round(v: Column, digits: int | None) -> Column:
    return v if digits is None else F.round(v, digits)


def in_coach_price(e: Column | str, sum_e: Column | str, scale: float = 1,
                   digits: int | None = PRICE_DIGITS) -> Column:
    """``scale*e*e/Se``, rounded to ``digits`` unless None; NULL when ``Se`` is 0."""
    return _round(F.try_divide(_term(_col(e), scale), _col(sum_e)), digits)


def billboard_price(e: Column | str, x: Column | str, sum_e: Column | str, sum_x: Column | str,
                    scale: float = 1, digits: int | None = PRICE_DIGITS) -> Column:
    """``scale*e*e/Se + (scale*x*x/Sx)/2``, rounded once; NULL when ``Se`` or ``Sx`` is 0."""
    entries_term = F.try_divide(_term(_col(e), scale), _col(sum_e))
    exits_term = F.try_divide(_term(_col(x), scale), _col(sum_x)) / F.lit(float(EXIT_DIVISOR))
    return _round(entries_term + exits_term, digits)


def _shifted(arr: Column, d: int, element_type: str) -> Column:
    """``arr`` moved by ``d`` places: element ``j`` is ``arr[j + d]``, NULL past either end."""
    n = F.size(arr)
    pad = F.array_repeat(F.lit(None).cast(element_type), F.lit(abs(d)))
    if d > 0:
        moved = F.concat(F.slice(arr, d + 1, F.greatest(n - d, F.lit(0))), pad)
    else:
        moved = F.concat(pad, arr)
    return F.slice(moved, 1, n)


RECORD_TYPE = "struct<id:int,station:string,entries:double,exits:double>"


def neighbourhood_sums(records: Column | str, radius: int = NEIGHBOUR_RADIUS) -> Column:
    """Add ``sum_entries`` and ``sum_exits`` to each record of an id-ordered array.

    ``records`` is ``array<struct<id, station, entries, exits>>`` with strictly
    increasing integer ids, so every record whose id lies within ``radius`` of
    a record's id sits within ``radius`` array slots of it. The array is zipped
    with copies of itself shifted by ``-radius .. radius`` places, and each
    record adds the shifted neighbours whose id is close enough: the work is
    linear in the snapshot size and gaps in the ids narrow the neighbourhood.
    """
    arr = _col(records)
    offsets = [d for d in range(-radius, radius + 1) if d != 0]
    fields = ",".join(f"c{k}:{RECORD_TYPE}" for k in range(len(offsets) + 1))
    zipped = F.arrays_zip(arr, *[_shifted(arr, d, RECORD_TYPE) for d in offsets]) \
        .cast(f"array<struct<{fields}>>")

    def with_sums(z: Column) -> Column:
        r = z["c0"]
        sum_e = F.lit(0.0)
        sum_x = F.lit(0.0)
        for d in range(-radius, radius + 1):
            if d == 0:
                n, near = r, F.lit(True)
            else:
                n = z[f"c{offsets.index(d) + 1}"]
                near = n.isNotNull() & (F.abs(n["id"] - r["id"]) <= radius)
            sum_e = sum_e + F.when(near, n["entries"]).otherwise(F.lit(0.0))
            sum_x = sum_x + F.when(near, n["exits"]).otherwise(F.lit(0.0))
        return F.struct(
            r["id"].alias("id"),
            r["station"].alias("station"),
            r["entries"].alias("entries"),
            r["exits"].alias("exits"),
            sum_e.alias("sum_entries"),
            sum_x.alias("sum_exits"),
        )

    return F.transform(zipped, with_sums)
