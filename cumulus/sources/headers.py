"""Column headers of a wide per-outcome table.

A wide table has four identifier columns (province, country, latitude,
longitude) and then one column per reported day. Headers are only
metadata: they are parsed on the driver, once per table, and the result
is used to build the Spark plan that reshapes the rows.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# The identifier headers of the public feed, keyed by their lower-case form
# with '/' as the separator, mapped to the names used in the case facts.
IDENTIFIERS = {
    "province/state": "province",
    "country/region": "country",
    "lat": "lat",
    "long": "lon",
}

_STORED_DAY = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")
_FEED_DAY = re.compile(r"^X?(\d{1,2})[/.](\d{1,2})[/.](\d{2})$")


@dataclass(frozen=True)
class Header:
    """One classified header: kind is 'id', 'day' or 'bad'."""

    position: int
    raw_name: str
    kind: str
    name: str | None
    date: dt.date | None


class HeaderError(ValueError):
    """Raised when a wide table has headers that cannot be ingested."""


def identifier_name(raw: str) -> str | None:
    """Fact-table name of an identifier header, or None.

    Accepts 'Province/State', 'Country/Region', 'Lat', 'Long' in any case,
    with '.' or '_' in place of '/'.
    """
    key = raw.lower().replace(".", "/").replace("_", "/")
    return IDENTIFIERS.get(key)


def day_of(raw: str) -> dt.date | None:
    """Date of a day header, or None when the header is not a valid day.

    Two spellings are understood: 'd_yyyy_MM_dd' as stored, and the
    feed's month/day/two-digit-year with an optional leading 'X' and '.'
    allowed for '/'. Two-digit years are 20yy.
    """
    m = _STORED_DAY.match(raw)
    if m:
        year, month, day = (int(g) for g in m.groups())
    else:
        m = _FEED_DAY.match(raw)
        if not m:
            return None
        month, day, yy = (int(g) for g in m.groups())
        year = 2000 + yy
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def classify(columns: list[str]) -> list[Header]:
    """Classify every header of a table, in column order (1-based)."""
    out = []
    for pos, raw in enumerate(columns, start=1):
        ident = identifier_name(raw)
        if ident is not None:
            out.append(Header(pos, raw, "id", ident, None))
            continue
        day = day_of(raw)
        if day is not None:
            out.append(Header(pos, raw, "day", day.isoformat(), day))
        else:
            out.append(Header(pos, raw, "bad", None, None))
    return out


@dataclass(frozen=True)
class WideLayout:
    """Validated layout of a wide table: identifier and day columns."""

    identifiers: dict[str, str]  # fact name -> raw column name
    days: dict[dt.date, str]  # day -> raw column name

    @property
    def first_day(self) -> dt.date | None:
        return min(self.days) if self.days else None

    @property
    def last_day(self) -> dt.date | None:
        return max(self.days) if self.days else None


def validate(columns: list[str], table: str = "wide table") -> WideLayout:
    """Check that a table is ingestible and return its layout.

    Every identifier must occur exactly once; every other column must be a
    day, and no day may occur twice. The error names the offending headers.
    """
    headers = classify(columns)
    bad = [h.raw_name for h in headers if h.kind == "bad"]
    if bad:
        raise HeaderError(f"{table}: columns that are not days: {bad}")
    identifiers: dict[str, str] = {}
    days: dict[dt.date, str] = {}
    for h in headers:
        if h.kind == "id":
            if h.name in identifiers:
                raise HeaderError(f"{table}: identifier {h.name!r} given twice: "
                                  f"{identifiers[h.name]!r}, {h.raw_name!r}")
            identifiers[h.name] = h.raw_name
        else:
            if h.date in days:
                raise HeaderError(f"{table}: day {h.name} given twice: "
                                  f"{days[h.date]!r}, {h.raw_name!r}")
            days[h.date] = h.raw_name
    missing = [n for n in IDENTIFIERS.values() if n not in identifiers]
    if missing:
        raise HeaderError(f"{table}: missing identifier columns: {missing}")
    return WideLayout(identifiers, days)
