"""Date expressions.

Source systems write the same date in three layouts. The separator decides the field order:
``05/01/2024`` is 1 May (month first) and ``05-01-2024`` is 5 January (day first). A text
parses only when it matches a layout in full, with a four-digit year, zero-padded fields, no
surrounding space, no time part and a real calendar day; ``try_to_date`` is that strict.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts, tried in this order.
DEFAULT_DATE_LAYOUTS: tuple[str, ...] = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def layout_guard(layout: str) -> str | None:
    """A regular expression every text that ``layout`` parses must match: each run of a
    numeric field letter becomes that many digits, other characters stand for themselves.
    None when the layout has other field letters (month names, eras, ...)."""
    out, i = [], 0
    while i < len(layout):
        ch = layout[i]
        j = i
        while j < len(layout) and layout[j] == ch:
            j += 1
        if ch.isalpha():
            if ch not in "yMdHms" or (ch != "y" and j - i > 2):
                return None
            out.append(f"[0-9]{{{j - i}}}")
        else:
            out.append(re.escape(ch) * (j - i))
        i = j
    return "^" + "".join(out) + "$"


def parse_mixed_date(c: Column | str, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> Column:
    """The first layout that parses the whole text, else NULL. Never raises.

    Each layout is tried only on texts of its shape (digits and separators in place), so a
    text reaches at most the parsers it could satisfy; a failed parse is far costlier than a
    pattern test. The result is the same as trying every layout in order."""
    c = _col(c)
    attempts = []
    for layout in layouts:
        parsed = F.try_to_date(c, layout)
        guard = layout_guard(layout)
        attempts.append(F.when(c.rlike(guard), parsed) if guard else parsed)
    return F.coalesce(*attempts)


def date_key(d: Column | str) -> Column:
    """The integer yyyyMMdd of a date (2024-01-15 gives 20240115)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column | str) -> Column:
    """The integer yyyyMM of a date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def calendar_attributes(d: Column) -> dict[str, Column]:
    """What reports group dates by, under the names the date dimension uses."""
    numbers = {"year": F.year, "month": F.month, "day": F.dayofmonth, "quarter": F.quarter}
    return {"date": d, **{name: part(d) for name, part in numbers.items()}, "day_of_week": F.date_format(d, "EEEE")}


def date_from_key(k: Column | str) -> Column:
    """The date of an integer yyyyMMdd key."""
    k = _col(k).cast("bigint")
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, computed from its
    calendar fields so that no session time zone takes part. Orders exactly as the timestamp."""
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6): seconds with microseconds
    return (
        day * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )
