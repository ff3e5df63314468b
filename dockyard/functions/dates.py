"""Load dates given as text: ISO ``yyyy-MM-dd`` or ``dd-MMM-yy``."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as used by dd-MMM-yy load dates.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
_DMY = re.compile(r"^(\d{2})-([A-Za-z]{3})-(\d{2})$")


def parse_day(text: str | _dt.date) -> _dt.date:
    """Parse a load-date parameter.

    Accepts ISO ``2021-12-26`` or ``26-Dec-21`` with the month in any letter
    case and the year read as 20yy.  Anything else raises ``ValueError``
    rather than silently selecting nothing.
    """
    if isinstance(text, _dt.datetime):
        return text.date()
    if isinstance(text, _dt.date):
        return text
    s = str(text).strip()
    m = _ISO.match(s)
    if m:
        return _dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    m = _DMY.match(s)
    if m and m.group(2).lower() in MONTHS:
        return _dt.date(2000 + int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)))
    raise ValueError(f"not a load date (yyyy-MM-dd or dd-MMM-yy): {text!r}")


def flexible_date(c: Column | str) -> Column:
    """Column version of :func:`parse_day`: null when the text is neither form."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dmy = F.when(s.rlike(r"^\d{2}-[A-Za-z]{3}-\d{2}$"), F.try_to_date(s, "dd-MMM-yy"))
    return F.coalesce(iso, dmy)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
