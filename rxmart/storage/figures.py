"""Row counts and data quality metrics, collected during the write to avoid a second scan.

All metrics are additive, so they are maintained incrementally across appends and partial
rewrites by adding the metrics of written rows and subtracting those of replaced rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxmart.functions.numbers import zero_if_null
from rxmart.operators.constraints import build_row_checks

# All other metrics are named '<rule>:<column>'.
ROWS, CONTROL_TOTAL = "rows", "control_total"

Metrics = dict[str, int]


@dataclass(frozen=True)
class QualityRules:
    """Not-null columns, allowed values per column, and a SQL expression for the control total."""

    required: Sequence[str] = ()
    domains: Mapping[str, Sequence[object]] = field(default_factory=dict)
    control_total: str | None = None

    def of_no_rows(self) -> Metrics:
        names = [ROWS, CONTROL_TOTAL] if self.control_total else [ROWS]
        names += [f"required:{column}" for column in self.required]
        return dict.fromkeys(names + [f"domain:{column}" for column in self.domains], 0)

    def recognised(self, metrics: Metrics | None) -> Metrics | None:
        """Return the stored metrics if their names match these rules, otherwise None."""
        return (
            metrics if metrics and metrics.keys() == self.of_no_rows().keys() else None
        )

    def _aggregates(self) -> list[Column]:
        totals = [zero_if_null(expr(self.control_total))] if self.control_total else []
        violation_counts = [
            count for *_, count in build_row_checks(self.required, self.domains)
        ]
        named_aggregates = zip(
            [F.count("*"), *totals, *violation_counts], self.of_no_rows(), strict=True
        )
        return [aggregate.alias(name) for aggregate, name in named_aggregates]

    def measure(self, df: DataFrame) -> Metrics:
        return df.agg(*self._aggregates()).first().asDict()

    def observe(self, df: DataFrame, write_fn: Callable[[DataFrame], None]) -> Metrics:
        """Collect metrics while `write_fn` writes the DataFrame. `write_fn` must not shuffle.

        Spark counts each task in a job's final stage exactly once. An earlier stage would be
        double-counted if it were retried after an executor loss.
        """
        observation = Observation()
        write_fn(df.observe(observation, *self._aggregates()))
        return observation.get


def combine_metrics(
    metrics: Metrics | None, delta: Metrics | None, sign: int = 1
) -> Metrics | None:
    """Add `delta` to the metrics, or subtract it if `sign` is -1. Unknown metrics stay None."""
    return metrics and {
        name: value + sign * delta[name] for name, value in metrics.items()
    }


def violations(metrics: Metrics) -> list[tuple[str, str, int]]:
    """Return (rule, column, violation count) for each check."""
    return [(*name.split(":"), count) for name, count in metrics.items() if ":" in name]


class LoadValidationError(ValueError):
    """A table was written but not published because its metrics failed validation."""


@dataclass(frozen=True)
class Gate:
    """Data quality thresholds a load must meet to be published. The defaults accept any load.

    A load can succeed and still lose most of a fact table or its history. `max_shrink_pct` limits
    the drop in row count, and `max_violation_pct` limits the percentage of rows that violate any
    single rule.
    """

    max_shrink_pct: float = 100
    max_violation_pct: float = 100

    def check(
        self, table_name: str, before: Metrics | None, after: Metrics | None
    ) -> None:
        if not after:
            return
        row_count = after[ROWS]
        if (
            before
            and 100 * (before[ROWS] - row_count) > self.max_shrink_pct * before[ROWS]
        ):
            raise LoadValidationError(
                f"{table_name} would shrink from {before[ROWS]} rows to {row_count}"
            )
        for rule, column, count in violations(after):
            if 100 * count > self.max_violation_pct * row_count:
                raise LoadValidationError(
                    f"{count} of the {row_count} rows of {table_name} break the {rule} rule of {column}"
                )
