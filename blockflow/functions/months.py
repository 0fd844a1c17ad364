"""Month parsing and filtering. A delivered file's month is recorded only in its file name."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match year 0000 without capturing it, because Spark would accept it as a valid year.
_FILE_MONTH_PATTERN = "0000-[0-9]{2}-01|([0-9]{4}-[0-9]{2}-01)"


def file_month(name: Column) -> Column:
    """Extract the first ``yyyy-MM-01`` date from a file name, returning null if it is missing or invalid."""
    return F.try_to_date(F.regexp_extract(name, _FILE_MONTH_PATTERN, 1))


def parse_file_month(name: str) -> date | None:
    """Parse the month from a file name. Python equivalent of :func:`file_month` for directory listings."""
    match = re.search(_FILE_MONTH_PATTERN, name)
    try:
        return date.fromisoformat(match.group()) if match else None
    except ValueError:
        return None


@dataclass(frozen=True)
class Period:
    """An inclusive range of months from ``first`` to ``last``, restricted to ``months_of_year``."""

    first: date | None = None
    last: date | None = None
    months_of_year: tuple[int, ...] = tuple(range(1, 13))

    def in_year(self, year: int) -> Period:
        """Return a period spanning ``year`` with the same ``months_of_year``."""
        return replace(self, first=date(year, 1, 1), last=date(year, 12, 1))

    def __contains__(self, month: date | None) -> bool:
        if month is None:
            return False
        return month.month in self.months_of_year and (
            self.first or month
        ) <= month <= (self.last or month)

    def covers(self, month: Column) -> Column:
        """Check whether a date column falls within the period. Column equivalent of ``in``."""
        predicate = F.month(month).isin(*self.months_of_year)
        if self.first:
            predicate &= month >= self.first
        if self.last:
            predicate &= month <= self.last
        return predicate
