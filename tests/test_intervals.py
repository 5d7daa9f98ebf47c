"""Tests for the interval operators against a brute-force comparison of every row with every event."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from journeylens.operators.intervals import (
    RangeJoinSpec,
    count_events_in_range,
    count_events_in_range_by,
    asof_join,
)
from journeylens.sources.frames import create_small_df
from tests.builders import DAY, HOUR, BASE_TIME, values

MICROSECOND = timedelta(microseconds=1)

pytestmark = pytest.mark.parametrize("side", ["before", "after"])


def make_proximity(side: str) -> RangeJoinSpec:
    return RangeJoinSpec(
        key="key",
        row_id="id",
        row_time="at",
        event_id="event_id",
        event_time="event_at",
        side=side,
        within=DAY,
    )


def random_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate rows skewed to one key and day, many on or within a microsecond of a window or bucket boundary."""
    rng = random.Random(seed)

    def random_timestamp():
        day = rng.choice([-2, -1, *[0] * 6, 1])
        hour = rng.choice([-12, -12, -5, 0, 0, 3, 11])
        return (
            None
            if rng.random() < 0.05
            else BASE_TIME
            + day * DAY
            + hour * HOUR
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    keys = [*["hot"] * 12, "a", "b", "", None]
    labels = ["x", "y", "", None]
    ids = [rng.choice([i] * 9 + [None]) for i in range(num_rows)]
    return [
        (row_id, rng.choice(keys), random_timestamp(), rng.choice(labels))
        for row_id in ids
    ]


ROWS = random_rows(1, 150)
EVENTS = random_rows(2, 250)


def find_events_in_window(row: tuple, side: str) -> list[tuple]:
    _, key, row_time, _ = row
    sign = 1 if side == "before" else -1
    candidates = [
        event
        for event in EVENTS
        if None not in (key, row_time, event[2]) and event[1] == key
    ]
    return [
        event
        for event in candidates
        if timedelta(0) < sign * (row_time - event[2]) <= DAY
    ]


@pytest.fixture
def frames(spark, with_and_without_slicing):
    return (
        create_small_df(spark, ROWS, "id int, key string, at timestamp, tag string"),
        create_small_df(
            spark, EVENTS, "event_id int, key string, event_at timestamp, label string"
        ),
    )


def test_counts_events_in_range(frames, side):
    rows_df, events_df = frames
    counts_df = count_events_in_range(
        rows_df,
        events_df.withColumnRenamed("label", "tag"),
        make_proximity(side),
        alike="tag",
    )
    expected = [
        (*row, len(matches), sum(event[3] == row[3] for event in matches))
        for row in ROWS
        for matches in [find_events_in_window(row, side)]
    ]
    assert Counter(values(counts_df)) == Counter(expected)


def test_asof_join_picks_nearest_event_and_breaks_ties_by_greatest_id(frames, side):
    def find_nearest_event(row):
        def sort_key(event):
            return -abs(event[2] - row[2]), -1 if event[0] is None else event[0]

        event_id, _, event_at, _ = max(
            find_events_in_window(row, side), key=sort_key, default=[None] * 4
        )
        return event_at, event_id

    joined_df = asof_join(*frames, make_proximity(side), ["event_id"]).select(
        "id", "key", "at", "tag", "nearest.*"
    )
    assert Counter(values(joined_df)) == Counter(
        (*row, *find_nearest_event(row)) for row in ROWS
    )


def test_counts_and_gaps_by_label(frames, side):
    expected = []
    for row in ROWS:
        counts, gap_seconds = Counter(), Counter()
        for _, _, event_at, label in find_events_in_window(row, side):
            counts[label] += 1
            gap_seconds[label] += abs(
                int(row[2].timestamp()) - int(event_at.timestamp())
            )
        expected += [
            (*row, label, counts[label], gap_seconds[label])
            for label in counts or [None]
        ]
    assert Counter(
        values(count_events_in_range_by(*frames, make_proximity(side), "label"))
    ) == Counter(expected)
