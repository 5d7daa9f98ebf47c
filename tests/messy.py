"""Generate small synthetic input tables that cover data quality edge cases.

The data includes duplicate IDs and ordering ties, nulls in every column, key skew (one member has a third of the rows),
inconsistent label case and whitespace, numbers on band boundaries, and timestamps at or next to window boundaries.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from journeylens.sources.feeds import FEEDS, Feed
from tests.builders import DAY, HOUR, make_delivery

_START = datetime(2024, 11, 27, tzinfo=UTC)
_ROW_COUNTS = {"members": 40, "call_center": 500, "digital_interactions": 900}
_KNOWN_MEMBER_IDS = ["M00000042", *[f"M{number}" for number in range(11)]]
_MEMBER_ID_CHOICES = [*_KNOWN_MEMBER_IDS, *["M00000042"] * 6, "m1", "M99", ""]

_CHOICES_BY_COLUMN = {
    "plan_type": ["HMO", "PPO", "hmo", "", "A/B=é 1%"],
    "segment": ["New", "At Risk"],
    "tenure_months": [-1, 0, 5, 5, 6, 12, 24, 36, 90],
    "age": [64, 65, 75, 85],
    "call_topic": [
        *["Billing Question"] * 5,
        "Technical Support",
        "Claims Status",
        "billing question",
        "",
        "É, 😠",
    ],
    "sentiment": ["negative", " Negative ", "NEGATIVE\t", "positive", "neutral"],
    "interaction_type": ["bill_pay", "bill_pay", "login", "claims_check", "Bill_Pay"],
    "outcome": [
        "success",
        " SUCCESS",
        "failure",
        "abandoned",
        "abandoned",
        " Abandoned ",
        "failure ",
    ],
    "status": ["Denied", "Denied", "denied", "Approved"],
    "change_type": ["change", "change", "Change", "new"],
    "pharmacy_type": ["specialty", "retail", "specialty "],
    "days_supply": [30, 60, 90, 14],
    "feedback_text": [
        'It said "try again", twice',
        "Quick and clear",
        "",
        "  ",
        "not helpful 😠",
    ],
}
_CHOICES_BY_TYPE = {
    "string": ["a", "B", "b", ""],
    "int": [-1, 0, 1, 2, 3, 4, 5, 7, 9, 11, 14, 15],
    "double": [
        -1.0,
        0.0,
        4.99,
        5.0,
        10.0,
        12.25,
        20.0,
        20.01,
        25.0,
        50.0,
        100.0,
        200.0,
        1000.0,
    ],
    "boolean": [True, False],
}
_MALFORMED_VALUES = [
    "n/a",
    "14.0",
    "$1,204.50",
    "2024-02-30",
    "2024-12-01 25:00:00",
    "Y",
    "3000000000",
    "NaN",
    "2024",
]


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 999_999]))
    return (
        _START + rng.randrange(37) * DAY + rng.choice([0, 1, 2, 2, 23]) * HOUR + jitter
    )


def _record(rng: random.Random, feed: Feed, num_rows: int) -> tuple[dict, datetime]:
    event_time = _random_timestamp(rng)
    temporal_choices = {
        "timestamp": [event_time],
        "date": [event_time.date()] * 9 + [(event_time - DAY).date()],
    }
    column_choices = {
        name: _CHOICES_BY_COLUMN.get(name)
        or temporal_choices.get(dtype)
        or _CHOICES_BY_TYPE[dtype]
        for name, dtype in feed.types.items()
    }
    column_choices[feed.key] = [f"{feed.name[:2].upper()}{rng.randrange(2 * num_rows)}"]
    column_choices["member_id"] = (
        _KNOWN_MEMBER_IDS if feed.key == "member_id" else _MEMBER_ID_CHOICES
    )
    return {
        name: None if rng.random() < 0.06 else rng.choice(choices)
        for name, choices in column_choices.items()
    }, event_time


def _generate_raw_rows(rng: random.Random, feed: Feed) -> list[dict]:
    rows = []
    num_rows = _ROW_COUNTS.get(feed.name, 150)
    for _ in range(num_rows):
        record, event_time = _record(rng, feed, num_rows)
        midnight = event_time.replace(hour=0, minute=0, second=0, microsecond=0)
        loaded_at = rng.choice(
            [
                *[midnight + DAY] * 5,
                midnight + 3 * DAY,
                event_time + 7 * DAY,
                midnight + 9 * DAY,
                midnight,
            ]
        )
        rows.append(
            {
                **record,
                "ingestion_timestamp": loaded_at,
                "source_file": rng.choice(["a.csv", "b.csv"]),
            }
        )
    for original in rng.sample(rows, num_rows // 5):
        column = rng.choice(feed.columns[1:])
        rows += [
            original,
            {**original, column: _record(rng, feed, num_rows)[0][column]},
        ]
    rng.shuffle(rows)
    return rows


def _generate_csv_line(rng: random.Random, feed: Feed) -> str:
    record, _ = _record(rng, feed, _ROW_COUNTS.get(feed.name, 150))
    fields = [
        f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value
        for value in record.values()
    ]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_VALUES)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        rng.choice([*[fields] * 8, fields[:3], [*fields, "extra"]])
    )
    return rng.choice([*[buffer.getvalue()] * 17, "", "   ", "\t"])


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table in the format expected by ``write_tables``."""
    rng = random.Random(seed)
    tables = {feed.name: _generate_raw_rows(rng, feed) for feed in FEEDS}
    tables["feed_lines"] = [
        line
        for feed in FEEDS
        for days, file_name, num_lines in [
            (40, "día 1+1 100%.csv", 12),
            (40, "a.csv", 6),
            (60, "a.csv", 2),
            (61, "z.csv", 0),
        ]
        for line in make_delivery(
            feed,
            [_generate_csv_line(rng, feed) for _ in range(num_lines)],
            _START + days * DAY,
            file_name,
        )
    ]
    tables["feed_lines"] += [
        {**line, "feed": "unknown"}
        for line in make_delivery(FEEDS[0], ["1,2024-01-01,TRUE"])
    ]
    tables["churn_labels"] = [
        {
            "member_id": member_id,
            "churned": rng.choice([True, False, None]),
            "fold": rng.randrange(5),
        }
        for member_id in [*_KNOWN_MEMBER_IDS[2:], "M99"]
    ]
    tables["experiment_assignments"] = [
        {
            "assignment_id": assignment_id,
            "experiment": rng.choice(["chat", "letter", "callback"]),
            "member_id": rng.choice([*_MEMBER_ID_CHOICES, None]),
            "arm": rng.choice(["control", "Control", "variant", None]),
            "assigned_at": _random_timestamp(rng) + rng.choice([-30, 0, 30]) * DAY,
        }
        for assignment_id in range(60)
    ]
    tables["action_playbook"] = [
        {
            "action_id": action_id,
            "lever": rng.choice(["Digital", "Operations", "Communications", "digital"]),
            "action_text": f"Action {action_id}",
            "savings_share": rng.choice([0.25, 0.5, None]),
            "experience_gain": rng.choice([1, 4, None]),
            "weeks_to_impact": rng.choice([0, 6, None]),
        }
        for action_id in range(16)
    ]
    return tables
