"""Builders for small input tables. All names, texts and data errors are synthetic."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shiftgauge.schema import FEEDS, ColumnType

Rows = list[dict]

NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

_VALID_CELLS = {
    "agents": {
        "name": "Ada Example",
        "team": "Billing",
        "role": "Associate",
        "start_date": "2024-01-01",
        "baseline_calls_per_day": "2",
        "baseline_avg_acw": "100",
        "baseline_avg_call_duration": "400",
        "site": "North",
    },
    "timeoff": {
        "pto_balance_hours": "80",
        "vacation_days_available": "10",
        "pto_used_hours_30d": "16",
        "last_pto_date": "2026-03-01",
    },
    "calls": {
        "call_date": "2026-03-02",
        "duration_seconds": "400",
        "acw_seconds": "100",
        "hold_seconds": "30",
        "transfer_count": "0",
        "received_at": NOON,
    },
    "transcripts": {
        "transcript_text": "Sorted out.",
        "sentiment_label": "Neutral",
        "sentiment_score": "0",
        "negative_keyword_count": "0",
        "received_at": NOON,
    },
    "daily_labels": {
        "label_date": "2026-03-02",
        "latent_pressure_score": "0.2",
        "pressure_band": "Low",
        "simulated_pressure_event": "false",
        "synthetic_stress_label": "0",
    },
}


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days from Monday, 2 March 2026."""
    return NOON.date() + datetime.timedelta(offset)


def make_feed_rows(name: str, overrides: Rows) -> Rows:
    """Build rows from valid defaults and overrides.

    Ids default to the row number, except a call's ``agent_id``, which defaults to 1.
    """
    id_columns = [rule.name for rule in FEEDS[name].rules if rule.kind is ColumnType.ID]
    default_agent = {"agent_id": 1} if name == "calls" else {}
    return [
        {
            "row_no": row_no,
            **dict.fromkeys(id_columns, row_no),
            **default_agent,
            **_VALID_CELLS[name],
            **override,
        }
        for row_no, override in enumerate(overrides, start=1)
    ]


def to_arrow(name: str, rows: Rows) -> pa.Table:
    """Convert feed rows to an Arrow table with the column types of an export."""
    types = {"row_no": pa.int64(), "received_at": _TIMESTAMP_TYPE}
    types |= {
        rule.name: pa.int64()
        for rule in FEEDS[name].rules
        if rule.kind is ColumnType.ID
    }
    columns = dict.fromkeys(["row_no", *FEEDS[name].columns, *_VALID_CELLS[name]])
    columns |= dict.fromkeys(column for row in rows for column in row)
    return pa.Table.from_pylist(
        rows, pa.schema((c, types.get(c, pa.string())) for c in columns)
    )


def feed(spark: SparkSession, name: str, overrides: Rows) -> DataFrame:
    """Return the output of ``make_feed_rows`` as a DataFrame."""
    return spark.createDataFrame(to_arrow(name, make_feed_rows(name, overrides)))


def write_folder(folder: Path, tables: dict[str, Rows]) -> str:
    """Write each feed to a Parquet file in ``folder`` and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_messy_tables(seed: int) -> dict[str, Rows]:
    """Generate five feeds over three months, with skewed agent and call ids and many duplicate keys."""
    rng = random.Random(seed)

    def noisy_cell(value: object) -> str | None:
        dirty_values = [
            None,
            "",
            "N/A",
            " ",
            "x",
            "-3",
            "1e13",
            f"\t{value}\N{NO-BREAK SPACE}",
        ]
        return rng.choice(dirty_values) if rng.random() < 0.12 else str(value)

    def noisy_number(low: int, high: int) -> str | None:
        return noisy_cell(rng.randint(low, high) + rng.choice([0, 0, 0, 0.5]))

    def noisy_key(value: int, max_id: int) -> int | None:
        dirty_keys = [None, 0, 1, rng.randint(1, max_id), rng.randint(1, max_id + 2)]
        return rng.choice(dirty_keys) if rng.random() < 0.15 else value

    def random_arrival_time(offset: int) -> datetime.datetime:
        return NOON + datetime.timedelta(
            days=offset, hours=rng.choice([-30, 0, 0, 1, 48, 49, 90])
        )

    agent_ids, call_ids = range(1, 13), range(1, 401)
    day_offsets = [-4, -3, -2, -1, 0, 1, 2, 20, 21, 22, 28, 29, 30, 31]
    call_days = {call_id: rng.choice(day_offsets) for call_id in call_ids}
    overrides_by_feed = {
        "agents": [
            {
                "agent_id": agent_id if agent_id == 1 else noisy_key(agent_id, 12),
                "name": noisy_cell(
                    rng.choice(["LÉa Test", "Lea Test", "Mio Test", "Zed Test"])
                ),
                "team": noisy_cell(rng.choice(["Returns", "returns", "Atención Plus"])),
                "start_date": noisy_cell(day(-rng.randint(100, 900))),
                "baseline_calls_per_day": noisy_number(1, 2),
                "baseline_avg_acw": (
                    noisy_number(0, 9) if agent_id > 10 else noisy_number(60, 140)
                ),
                "site": noisy_cell("North"),
            }
            for agent_id in agent_ids
        ],
        "timeoff": [
            {
                "timeoff_id": agent_id if agent_id == 1 else noisy_key(agent_id, 12),
                "agent_id": agent_id if agent_id == 1 else noisy_key(agent_id, 12),
                "pto_balance_hours": noisy_number(0, 90),
                "last_pto_date": noisy_cell(day(rng.randint(-120, 40))),
            }
            for agent_id in agent_ids
        ],
        "calls": [
            {
                "call_id": noisy_key(call_id, 400),
                "transcript_id": noisy_key(call_id, 400),
                "agent_id": (
                    1 if rng.random() < 0.33 else noisy_key(rng.choice(agent_ids), 12)
                ),
                "call_date": noisy_cell(day(call_days[call_id])),
                "duration_seconds": noisy_number(100, 9000),
                "acw_seconds": noisy_number(25, 200),
                "hold_seconds": noisy_number(0, 150),
                "transfer_count": noisy_number(0, 4),
                "received_at": random_arrival_time(call_days[call_id]),
            }
            for call_id in call_ids
        ],
        "transcripts": [
            {
                "call_id": noisy_key(call_id, 400),
                "transcript_id": noisy_key(call_id, 400),
                "transcript_text": noisy_cell(
                    rng.choice(["Upset, ANGRY", 'A "cancellation"\n', "Ok"])
                ),
                "sentiment_label": noisy_cell(
                    rng.choice(["Positive", "Negative", "negative"])
                ),
                "sentiment_score": noisy_cell(
                    round(rng.uniform(-1.1, 1.1), rng.choice([1, 7]))
                ),
                "negative_keyword_count": noisy_number(0, 2),
                "received_at": random_arrival_time(call_days[call_id]),
            }
            for call_id in call_ids
        ],
        "daily_labels": [
            {
                "agent_id": noisy_key(agent_id, 12),
                "label_date": noisy_cell(
                    rng.choice([day(offset), f"{day(offset):%Y%m%d}"])
                ),
                "latent_pressure_score": noisy_cell(
                    rng.choice([0.4, 0.65, round(rng.random(), 4)])
                ),
                "simulated_pressure_event": noisy_cell(rng.choice(["Y", "no"])),
                "synthetic_stress_label": noisy_cell(rng.choice(["0", "0", "1.0"])),
            }
            for agent_id in agent_ids
            for offset in day_offsets
        ],
    }
    tables = {}
    for name, overrides in overrides_by_feed.items():
        rows = make_feed_rows(name, overrides)
        duplicates = rng.choices(rows, k=len(rows) // 8)
        rows += [row | {"row_no": 1000 + 3 * i} for i, row in enumerate(duplicates)]
        tables[name] = rng.sample(rows, len(rows))
    return tables
