"""Date range, state and document type filters for views."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from rxmart.functions.dates import month_label
from rxmart.functions.numbers import in_any_range

# Above this many spans, an IN set lookup is faster than one range predicate per span.
_MAX_PREDICATE_SPANS = 16


@dataclass(frozen=True)
class Scope:
    """Filters for a view. Every filter is optional, and both date bounds are inclusive."""

    start: date | None = None
    end: date | None = None
    state: str | None = None
    type_code: int | None = None

    @classmethod
    def last_days(
        cls,
        days: int,
        today: date,
        state: str | None = None,
        type_code: int | None = None,
    ) -> Scope:
        """Create a scope from `days` days ago through `today`, covering `days + 1` dates."""
        return cls(today - timedelta(days=days), today, state, type_code)

    @property
    def all_time(self) -> bool:
        return self.start is None and self.end is None

    @property
    def columns(self) -> set[str]:
        """The columns required to filter rows at daily grain."""
        filters = {
            "day": self.start or self.end,
            "state": self.state,
            "type_code": self.type_code,
        }
        return {name for name, value in filters.items() if value is not None}

    def period_only(self) -> Scope:
        return Scope(self.start, self.end)

    def any_type(self) -> Scope:
        return replace(self, type_code=None)

    def whole_months(self) -> Scope:
        """Expand the date range to full calendar months."""
        start, end = self.start, self.end
        return replace(
            self,
            start=start and start.replace(day=1),
            end=end and end.replace(day=calendar.monthrange(end.year, end.month)[1]),
        )

    def split_months(self) -> tuple[Scope, list[Scope]]:
        """Split the date range into its full months and any leading or trailing partial months.

        The range must contain at least one full month.
        """
        expanded = self.whole_months()
        full_months = self
        partial_months = []
        if self.start != expanded.start:
            partial_months.append(
                replace(self, end=Scope(end=self.start).whole_months().end)
            )
            full_months = replace(
                full_months, start=partial_months[-1].end + timedelta(days=1)
            )
        if self.end != expanded.end:
            partial_months.append(replace(self, start=self.end.replace(day=1)))
            full_months = replace(
                full_months, end=partial_months[-1].start - timedelta(days=1)
            )
        return full_months, partial_months

    def at_grain(self, columns: Collection[str]) -> Scope:
        """Return a scope with only the filters supported by a table with these columns.

        The type filter is dropped for a fact table that is not broken down by type, and the
        date range is expanded to full months for a monthly fact table.
        """
        if "day" in columns:
            period = self
        elif "month" in columns:
            period = self.whole_months()
        else:
            period = FULL_SCOPE
        return Scope(
            period.start,
            period.end,
            self.state if "state" in columns else None,
            self.type_code if "type_code" in columns else None,
        )

    def condition(self, monthly: bool = False) -> Column:
        """Build the filter predicate, with date bounds on `month` if `monthly`, else on `day`."""
        period_column, to_bound = ("month", month_label) if monthly else ("day", lit)
        predicates = []
        if self.start is not None:
            predicates.append(col(period_column) >= to_bound(self.start))
        if self.end is not None:
            predicates.append(col(period_column) <= to_bound(self.end))
        if self.state is not None:
            predicates.append(col("state") == self.state)
        if self.type_code is not None:
            predicates.append(col("type_code") == self.type_code)
        return reduce(and_, predicates) if predicates else lit(True)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows in scope."""
        if not self.columns:
            return df
        return df.filter(self.condition(monthly="day" not in df.columns))


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class Periods:
    """A possibly non-contiguous set of dates, stored as sorted, inclusive (start, end) `spans`."""

    spans: tuple[tuple[date, date], ...]

    @classmethod
    def of_days(cls, days: Iterable[date]) -> Periods:
        return cls._joined((day, day) for day in days)

    @classmethod
    def of_months(cls, labels: Iterable[str]) -> Periods:
        month_starts = (date.fromisoformat(f"{label}-01") for label in labels)
        return cls._joined(
            (start, Scope(end=start).whole_months().end) for start in month_starts
        )

    @classmethod
    def _joined(cls, spans: Iterable[tuple[date, date]]) -> Periods:
        merged: list[tuple[date, date]] = []
        for start, end in sorted(set(spans)):
            if merged and (start - merged[-1][1]).days == 1:
                start = merged.pop()[0]
            merged.append((start, end))
        return cls(tuple(merged))

    def condition(self, columns: Collection[str]) -> Column:
        """Build the filter predicate on `day`, or on `month` if there is no `day` column."""
        days = (
            start + timedelta(n)
            for start, end in self.spans
            for n in range((end - start).days + 1)
        )
        if "day" not in columns:
            # Use IN: range predicates would reformat a `month` derived from `day` for every bound.
            return col("month").isin(sorted({*map(month_label, days)}))
        if len(self.spans) <= _MAX_PREDICATE_SPANS:
            return in_any_range(col("day"), self.spans)
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return expr(f"day IN ({date_literals})")

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition(df.columns))
