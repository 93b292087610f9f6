"""The inputs available to a plan."""

from __future__ import annotations

from datetime import date

from rxmart.mart import Mart
from rxmart.operators.lookups import KeyFrequencies
from rxmart.sources import Source


class PlanInputs(Mart):
    """Access to other mart tables, the operational source and the calendar's date range.

    `hot_keys` caches skew statistics across plans, so that each column is profiled only once.
    """

    source: Source
    calendar_start: date
    today: date
    hot_keys: dict[str, KeyFrequencies]
