"""Check that sketch-based estimates match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from journeylens.queries import insights
from tests.builders import DAY, BASE_TIME, make_call, values, write_tables


@pytest.fixture(scope="module")
def calls() -> list[dict]:
    rng = random.Random(6)
    random_calls = [
        make_call(
            BASE_TIME - rng.randrange(45) * DAY,
            member_id=rng.choice(
                [None, "hot", f"M{rng.randrange(20_000)}", f"M{rng.randrange(20_000)}"]
            ),
            call_topic=rng.choice([*["Billing Question"] * 8, "", None]),
            handle_time_minutes=rng.choice(
                [None, -1.0, 20.0, *[round(rng.lognormvariate(2, 1), 2)] * 9]
            ),
        )
        for _ in range(30_000)
    ]
    return [
        *random_calls,
        make_call(call_topic="anonymous", member_id=None),
        make_call(call_date=None),
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, calls) -> str:
    return write_tables(
        tmp_path_factory.mktemp("calls"), call_center=calls + calls[:500]
    )


def test_rolling_callers(spark, calls, data_dir):
    callers = defaultdict(list)
    for row in calls:
        if row["call_date"]:
            callers[row["call_date"], row["call_topic"]].append(row["member_id"])

    estimates = values(insights.approx_rolling_callers(spark, data_dir))
    assert len(estimates) == len(callers)
    for day, topic, total_calls, approx_count in estimates:
        window_callers = [
            member_id
            for offset in range(30)
            for member_id in callers.get((day - offset * DAY, topic), [])
        ]
        exact_count = len(set(window_callers) - {None})
        assert total_calls == len(window_callers)
        assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_handle_time_quantiles(spark, calls, data_dir):
    groups = defaultdict(list)
    for row in calls:
        if row["handle_time_minutes"] is not None:
            month = row["call_date"] and f"{row['call_date']:%Y-%m}"
            groups[month, row["call_topic"]].append(row["handle_time_minutes"])

    estimates = values(insights.approx_handle_time_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for month, topic, call_count, long_calls, *quantiles in estimates:
        handle_times, tolerance = sorted(groups[month, topic]), 0.005 * call_count + 1
        assert (call_count, long_calls) == (
            len(handle_times),
            sum(value > 20 for value in handle_times),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(handle_times, value) + 1
            max_rank = bisect_right(handle_times, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * call_count
                <= max_rank + tolerance
            )
