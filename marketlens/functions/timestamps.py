"""Strict parsing of timestamp texts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"


def text_shape(fmt: str) -> str:
    """The regular expression of texts in a datetime pattern of digits: each
    pattern letter stands for one digit, everything else for itself."""
    if re.search("[^yMdHmsS]", re.sub("[^A-Za-z]", "", fmt)):
        raise ValueError(f"timestamp pattern {fmt!r} has parts that are not digits")
    return "^" + "".join("[0-9]" if c.isalpha() else re.escape(c) for c in fmt) + r"\z"


def parse_timestamp(col: str | Column, fmt: str = ISO_SECONDS) -> Column:
    """Parse text of exactly one shape into a timestamp without time zone.

    Any other shape (date only, a ``T`` separator, surrounding white space,
    words, empty text) and impossible values such as Feb 30 or hour 24 give
    NULL. The shape check comes first because a cast would also accept
    date-only text.
    """
    c = F.col(col) if isinstance(col, str) else col
    iso = c if fmt == ISO_SECONDS else _in_iso_order(c, fmt)
    return F.when(c.rlike(text_shape(fmt)), iso.try_cast("timestamp_ntz"))


def _in_iso_order(c: Column, fmt: str) -> Column:
    """Text of the shape ``fmt`` with its parts as ISO text puts them. No time
    zone is involved, so times that a zone skips stay as they are."""
    def part(letter: str) -> Column:
        found = re.search(f"{letter}+", fmt)
        return F.substring(c, found.start() + 1, len(found[0])) if found else F.lit("00")

    return F.concat(part("y"), F.lit("-"), part("M"), F.lit("-"), part("d"), F.lit(" "),
                    part("H"), F.lit(":"), part("m"), F.lit(":"), part("s"), F.lit("."), part("S"))


def parse_date(col: str | Column) -> Column:
    """Calendar date of ``yyyy-MM-dd HH:mm:ss`` text; other shapes give NULL."""
    return F.to_date(parse_timestamp(col))


_MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, rounded down.

    23:00 to 01:00 the next day is 0 and one hour backwards is -1. Computed
    from the microsecond difference, because ``datediff`` counts calendar
    boundaries and ``timestampdiff(DAY)`` rounds toward zero.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    whole = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return whole.cast("int")
