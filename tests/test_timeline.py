"""Test the time-bucketed operators against a naive computation over each key's sorted events."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rxmart.operators import timeline
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def by_key():
    """Events with tied and negative times, gaps of exactly one window, null items and a hot key."""
    rng = random.Random(5)
    events = defaultdict(list)
    for key, size in [
        (0, 900),
        (1, 1),
        *[(n, rng.randrange(2, 40)) for n in range(2, 90)],
    ]:
        time = rng.randrange(-300, 50)
        for _ in range(size):
            time += rng.choice([0, 0, 1, 2, 4, 5, 5, 5, 6, 7, 30])
            events[key].append(
                (time, None if key == 2 else rng.choice([None, *range(6)]))
            )
    events[90] = [(5 * n, n) for n in range(200)]
    return events


@pytest.fixture(scope="module")
def events(spark, by_key):
    rows = [(key, *event) for key, key_events in by_key.items() for event in key_events]
    return spark.createDataFrame(rows, "key long, time long, item long")


def window(key_events, end, width):
    return [item for time, item in key_events if end - width < time <= end]


@pytest.mark.parametrize("cells_per_block", [1, 2, 7, timeline.CELLS_PER_BLOCK])
def test_runs_are_not_split_at_block_boundaries(events, by_key, cells_per_block):
    expected = []
    for key, key_events in by_key.items():
        runs = []
        for time, _ in key_events:
            if not runs or time - runs[-1][-1] > 5:
                runs.append([])
            runs[-1].append(time)
        expected += [(key, run[0], run[-1], len(run)) for run in runs if len(run) >= 4]
    cells_df = timeline.runs(events, gap=5, min_size=4, cells_per_block=cells_per_block)
    run_events_df = events.select("*", timeline.time_cell(5)).join(
        cells_df, ["key", "cell"]
    )
    assert_same_rows(
        run_events_df.groupBy("key", "run").agg(F.max("time"), count("*")), expected
    )


@pytest.mark.parametrize("width", [1, 5, 12])
def test_max_rolling_count(events, by_key, width):
    expected = [
        max(
            ((key, len(window(key_events, end, width)), end) for end, _ in key_events),
            key=lambda row: row[1],
        )
        for key, key_events in by_key.items()
    ]
    assert_same_rows(timeline.max_rolling_count(events, width), expected)


@pytest.mark.parametrize("width", [1, 5, 12])
def test_max_rolling_distinct(events, by_key, width):
    peaks = {
        key: max(
            len(set(window(key_events, end, width)) - {None}) for end, _ in key_events
        )
        for key, key_events in by_key.items()
    }
    expected = [(key, peak) for key, peak in peaks.items() if peak]
    assert_same_rows(timeline.max_rolling_distinct(events, width), expected)
