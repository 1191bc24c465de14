"""Calendar month value type and month arithmetic."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, indexed from January of year 0 to support arithmetic and ordering."""

    index: int

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing ``day``."""
        return cls(day.year * 12 + day.month - 1)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in ``yyyy-MM`` format."""
        return cls.of(datetime.strptime(text, "%Y-%m"))

    @property
    def first_day(self) -> date:
        return date(self.index // 12, self.index % 12 + 1, 1)

    @property
    def last_day(self) -> date:
        month_start = self.first_day
        return month_start.replace(
            day=calendar.monthrange(month_start.year, month_start.month)[1]
        )

    def through(self, end: Month) -> list[Month]:
        """Return all months from this month to ``end``, inclusive."""
        return [Month(index) for index in range(self.index, end.index + 1)]

    def __add__(self, months: int) -> Month:
        return Month(self.index + months)

    def __sub__(self, months: int) -> Month:
        return Month(self.index - months)

    def __str__(self) -> str:
        return self.first_day.isoformat()[:7]


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the target month."""
    last_day = (Month.of(day) - months).last_day
    return last_day.replace(day=min(day.day, last_day.day))
