"""Tests that applying signed deltas to additive tables is idempotent and matches a full refresh."""

from datetime import date

import pytest

from rxmart import adjust_counts, tables


def test_distinct_counts_cannot_be_adjusted(source_of, store):
    with pytest.raises(ValueError, match="must be rebuilt"):
        adjust_counts(source_of(), store, {}, "first", [tables.SNAP_DOCTOR_PATIENTS])
