"""Synthetic input tables for a small park, covering the edge cases that the jobs must handle."""

import math
from datetime import UTC, date, datetime, time, timedelta
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slotcast.sources.inputs import SCHEMAS

NAN, INFINITY = math.nan, math.inf

LOOP = "Alpha: Loop"
TWIN = "Alpha Loop"
WHEEL = ' Café "Tall", Wheel '
OWL = "Night Owl 観覧車"
SITE = "https://queues.example/rides/north-pier"
LOOP_PAGE = f"{SITE}/alphaloop/"
WHEEL_PAGE = f"{SITE}/caftallwheel/"
OWL_PAGE = f"{SITE}/owl/"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in columns})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def days(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


# Three date ranges, spanning the warm-up period, the training cutoff and the target day.
OPEN_DAYS = [
    *days(date(2023, 1, 2), date(2023, 2, 20)),
    *days(date(2024, 8, 8), date(2024, 9, 16)),
    *days(date(2025, 3, 20), date(2025, 4, 25)),
]
DAYS_WITHOUT_WEATHER = {
    date(2023, 1, 20),
    date(2024, 9, 3),
    date(2025, 3, 27),
    date(2025, 4, 17),
}
TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%m/%d/%Y %H:%M:%S",
    "%Y-%m-%d %H:%M",
)


def wait_readings(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for ride, base_wait in ((LOOP, 40), (TWIN, 10), (WHEEL, 25)):
        for day in OPEN_DAYS:
            park = None if day.day % 3 == 2 else f"Pier {day.year}"
            for minute in range(9 * 60, 19 * 60, 5):
                demand_factor = 1 + math.sin(minute / 150) / 2 + (day.weekday() > 4) / 2
                wait = 5.0 * round((base_wait * demand_factor + rng.normal(0, 3)) / 5)
                seconds = minute * 60 + int(rng.integers(0, 200))
                read_at = datetime.combine(day, time()) + timedelta(seconds=seconds)
                raw_ts = read_at.strftime(TIME_FORMATS[day.day % len(TIME_FORMATS)])
                rows.append((ride, raw_ts, wait, park, f"download {day:%Y-%m}.csv"))
    edge_timestamps = [
        *("2025-04-22 09:02:30", "2025-04-22 09:07:30", "2025-04-22T09:02:30.907"),
        " 4/22/2025 9:02 ",
        *(
            "22/4/2025 08:02:30",
            "2025-04-22 19:57:29",
            "2025-04-25 23:58:00",
            "2025-03-09 02:30",
        ),
        *(
            "2025-03-30 02:30:00",
            "2025-02-30 10:00",
            "13/13/2025 9:30",
            "2025-04-22 24:00",
            "n/a",
        ),
        *(
            "2025-04-22 10:00:60",
            "2025-04-22",
            "2025-04-22 10:00\n",
            "0000-01-01 10:00",
            "",
            None,
        ),
    ]
    edge_cases = [(LOOP, raw_ts, 360.0, "", "odd.csv") for raw_ts in edge_timestamps]
    edge_cases += [
        (ride, "2025-04-22 10:00", 5.0, None, "odd.csv") for ride in (None, "")
    ]
    for minute, waits in enumerate(
        [[-9.0], [-9.0, None], [NAN], [INFINITY, 7.5], [0.0], [-0.0]]
    ):
        edge_cases += [
            (TWIN, f"2025-04-22 19:{30 + 5 * minute}", wait, None, "odd.csv")
            for wait in waits
        ]
    edge_cases.append((OWL, "2024-01-05 22:10", 15.0, None, "odd.csv"))
    duplicates = [
        (*row[:4], "again.csv") for row in rows[::97] + edge_cases + edge_cases
    ]
    return [
        *rows,
        *edge_cases,
        *duplicates,
        (None, None, None, None, "nothing usable.csv"),
    ]


def download_files() -> list[tuple]:
    quoted_wheel = '" Café ""Tall"", Wheel "'
    file_contents = {
        "download (1).csv": (
            f"\ufeffRide,Date/Time,Wait Time\r\n{LOOP},2025-04-27 10:00,35\r\n\r\n"
            f"{quoted_wheel},4/26/2025 9:02,N/A\r\n{LOOP},2023-01-25 12:00,500\r\n{LOOP},short\r\n"
            f'{LOOP},2025-04-27 10:05,5,long\r\n"{LOOP},2025-04-27 10:10,5\r\n'
            f'Al"pha,2025-04-27 10:15,5\r\n,2025-04-27 10:20,5\r\n{LOOP},soon,5\r\n'
        ),
        "download [2]: é+%41.csv": (
            '"Wait Time","Note","Park","Date/Time","Ride"\n'
            f'"35","","","2025-04-27T10:00:00","{LOOP}"\n-4,x,Pier,2024-09-16 08:10,{LOOP}\n'
            f"1e1,,Pier,2024-09-16 12:00,{LOOP}\n5d,,,2025-04-22 19:30,{TWIN}\n"
            "20,,,2024-03-01 12:01, New Ride\nWait Time,Note,Park,Date/Time,Ride"
        ),
        "download/../no wait.csv": f"Date/Time,Ride\n2025-04-27 10:01,{LOOP}\n",
        "download no ride.csv": "Date/Time,Wait Time\n2025-04-27 10:01,5\n",
        "download header.csv": "Ride,Date/Time,Wait Time\n",
        "download.csv": "",
        "Download.csv": "Ride,Date/Time,Wait Time\nIgnored,2025-04-27 10:00,5\n",
        "download.csv.tmp": "Ride,Date/Time,Wait Time\nIgnored,2025-04-27 10:00,5\n",
    }
    return [
        (name, datetime(2025, 4, 28, tzinfo=UTC), text)
        for name, text in file_contents.items()
    ]


def daily_weather(rng: np.random.Generator) -> list[tuple]:
    dates = sorted(
        {*OPEN_DAYS, date(2025, 4, 26), date(2025, 4, 27)} - DAYS_WITHOUT_WEATHER
    )
    rows = [
        (
            f"{day.day}/{day.month}/{day.year}",
            *map(float, rng.integers((50, 35), (70, 50))),
        )
        for day in dates
    ]
    edge_cases = [rows[0], ("10/02/2023", 99.0, 1.0)]
    edge_cases += [(" 01/06/2024 ", NAN, 40.0), ("1/6/2024", None, 40.0)]
    edge_cases += [
        (raw_date, 1.0, 1.0)
        for raw_date in ("Date", None, "31/2/2024", "2024-06-02", "2/6/24")
    ]
    return [(*row, 30.0, None) for row in rows + edge_cases]


def weather_forecasts(rng: np.random.Generator) -> list[tuple]:
    forecast_days = [day for day in OPEN_DAYS if day.day != 9] + days(
        date(2025, 4, 26), date(2025, 5, 2)
    )
    rows = [
        (day - timedelta(days=lead_days), day, *map(float, rng.integers(35, 70, 2)))
        for day in forecast_days
        for lead_days in (0, 2, 2, 5)
        if day != date(2025, 4, 29)
    ]
    rows += [(date(2025, 4, 25), date(2025, 4, 26), high, 40.0) for high in (None, NAN)]
    return [(forecast_id, *row) for forecast_id, row in enumerate(rows)]


def ride_models(rng: np.random.Generator) -> list[tuple]:
    model_ids = count()

    def make_model_row(label: str, day: int, shape: list[int], **overrides) -> tuple:
        num_weights = sum((inputs + 1) * outputs for inputs, outputs in pairwise(shape))
        defaults = {
            "low": [0.0] * 14,
            "high": [1.0, 0.0] + [60.0] * 12,
            "shape": shape,
            "weights": rng.normal(0.2, 1, num_weights).tolist(),
        }
        family = "network" if len(shape) > 2 else "ridge"
        saved_at = datetime(2025, 1, day, tzinfo=UTC)
        return (
            next(model_ids),
            label,
            family,
            saved_at,
            *(defaults | overrides).values(),
        )

    return [
        make_model_row("Alpha_Loop", 1, [14, 1]),
        make_model_row("Alpha_Loop", 2, [14, 1]),
        make_model_row("Alpha_Loop", 2, [14, 6, 3, 1]),
        make_model_row("Alpha_Loop", 3, [14, 1], weights=[1.0] * 14),
        make_model_row("Alpha_Loop", 4, [14, 1], weights=[1.0] * 14 + [NAN]),
        make_model_row('_Café_"Tall",_Wheel_', 1, [14, 1]),
        make_model_row("Night_Owl_観覧車", 1, [14, 1], low=None),
        make_model_row("Night_Owl_観覧車", 2, [14, 1], high=[1.0] * 13 + [None]),
        make_model_row("Night_Owl_観覧車", 3, [14, 0, 1]),
        make_model_row("Night_Owl_観覧車", 4, [14]),
        make_model_row("Night_Owl_観覧車", 5, []),
        make_model_row("Unknown", 1, [14, 1]),
    ]


def issued_forecasts(rng: np.random.Generator) -> list[tuple]:
    early_ts, late_ts = (datetime(2025, 4, 20, hour, tzinfo=UTC) for hour in (6, 18))
    rows = [
        (
            early_ts,
            ride,
            model,
            datetime(2025, 4, day, hour, minute),
            float(rng.normal(25, 15)),
        )
        for ride in (LOOP, TWIN, WHEEL, "ALPHA LOOP", "alpha-loop")
        for model in ("ridge", "forest")[: 1 + (ride != WHEEL)]
        for day in (22, 23, 28)
        for hour in (9, 12, 19)
        for minute in (5, 30, 35)
    ]
    rows += [
        (late_ts, *row[1:4], value)
        for row, value in zip(rows, (None, NAN, 1.0), strict=False)
    ]
    rows += [(*rows[5][:4], 2.0)]
    unaligned_times = [
        datetime(2025, 4, 22, *time_parts)
        for time_parts in ((12, 7), (12, 5, 0, 1), (0, 0))
    ]
    rows += [(early_ts, LOOP, "ridge", slot_time, 3.0) for slot_time in unaligned_times]
    rows_with_ids = [(forecast_id, *row) for forecast_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::7]


def watch_list() -> list[tuple]:
    return [
        *((LOOP_PAGE, threshold) for threshold in (30.0, 45.0, None, NAN)),
        *((WHEEL_PAGE, 30.0), (WHEEL_PAGE, 30.0), (OWL_PAGE, None), ("nowhere", 30.0)),
        *(
            (LOOP_PAGE.upper(), 30.0),
            (LOOP_PAGE + "x", 30.0),
            ("alphaloop/", 30.0),
            ("a//", 30.0),
        ),
    ]


def page(wait: object, average: object = 22.5) -> str:
    number_divs = "".join(
        f'<div class="data-number">{value}</div>' for value in (wait, average)
    )
    return f'<html><body><div id="wait-menu">{number_divs}</div></body></html>'


def page_snapshots() -> list[tuple]:
    """Return snapshots in arrival order. Paris is UTC+1 on 29 March and UTC+2 from 30 March."""
    raw_waits = [
        "15",
        "29.9",
        "30",
        "0",
        "Closed",
        "5d",
        "",
        "&nbsp;7&#9;",
        "<b>1</b> <b>0</b>",
        "-3",
    ]
    polls = [
        (
            url,
            f"{day} {hour:02d}:{minute:02d}:07.25",
            200,
            "text/html",
            page(wait, index),
        )
        for day in ("2025-03-29", "2025-03-30", "2025-04-22")
        for hour in (7, 10, 21)
        for index, (minute, wait) in enumerate(
            zip(range(0, 40, 4), raw_waits, strict=True)
        )
        for url in (LOOP_PAGE, WHEEL_PAGE, OWL_PAGE)
    ]
    noon = "2025-04-22 10:05:00"
    urls = (LOOP_PAGE, LOOP_PAGE, "nowhere", "a//")
    polls += [(url, noon, 200, "Text/HTML", page(12)) for url in urls]
    polls += [('un,"listed"\r\n/x/', noon, 200, "text/html", page(12))]
    polls += [
        (LOOP_PAGE, f"2025-04-22 {time_of_day}", 200, "text/html", page(5))
        for time_of_day in (
            "07:00:00",
            "07:00:00.000001",
            "20:59:59.999999",
            "21:00:00",
            "22:30:00",
        )
    ]
    polls += [
        (LOOP_PAGE, "2025-04-24 10:00:00", *response)
        for response in (
            (None, None, None),
            (500, "text/html", page(5)),
            (200, None, page(5)),
            (200, "application/json", page(5)),
            (200, "text/html", None),
            (200, "text/html", f"<!-- {page(5)} --><script>{page(5)}</script>"),
            (
                200,
                "text/html",
                f"<div id=wait-menu><div class=data-number>5</div></div>{page(5)}",
            ),
        )
    ]
    polls += [(WHEEL_PAGE, "2025-03-29 10:00:01", 200, "text/html", page(1))]
    rows = [
        (
            snapshot_id,
            url,
            datetime.fromisoformat(polled_at).replace(tzinfo=UTC),
            *response,
        )
        for snapshot_id, (url, polled_at, *response) in enumerate(polls)
    ]
    return rows + rows[::5]


def make_events(rng: np.random.Generator) -> list[tuple]:
    start = datetime(2024, 3, 5)
    rows = [
        (
            start + timedelta(seconds=int(offset)),
            int(offset % 3),
            float(offset % 50 - 5),
        )
        for offset in rng.integers(0, 9 * 86400, 400)
    ]
    rows += [
        (datetime(2024, 3, 13, hour, 30, 0, 900_000), 7, 1.0 + hour)
        for hour in (2, 3, 23)
    ]
    rows += [(start, 8, NAN), (start, 8, -1.0), (start, 9, None)]
    rows += [(start, None, 1.0), (None, 10, 1.0)]
    return [(1, *row) for row in rows]


def write_edge_case_tables(folder: Path) -> None:
    """Write all edge-case input tables to ``folder``."""
    rng = np.random.default_rng(7)
    tables = {
        "wait_readings": wait_readings(rng),
        "download_files": download_files(),
        "daily_weather": daily_weather(rng),
        "weather_forecasts": weather_forecasts(rng),
        "ride_models": ride_models(rng),
        "issued_forecasts": issued_forecasts(rng),
        "watch_list": watch_list(),
        "page_snapshots": page_snapshots(),
        "events": make_events(rng),
    }
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
