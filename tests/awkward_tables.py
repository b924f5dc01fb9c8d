"""Builders for edge-case test tables. All data is synthetic, including the corrupted files and payloads."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from hourcast import schemas
from hourcast.schemas import (
    ACTUAL_COLUMNS,
    CURRENT_COLUMNS,
    FEATURES,
    MEASURES,
    PREDICTED_COLUMNS,
    TARGETS,
)
from tests.support import instant, write_table

NAN = float("nan")
HOT_KEY_CITY = "Vorrowmere"
QUOTED_CITY = ' L\'Île "Haute", Nord '

# Daylight saving time starts in North America that night.
START = datetime(2024, 3, 9, 20)


def _calendar_fields(time: datetime) -> dict:
    return {
        "time": time,
        "hour": time.hour,
        "day": time.day,
        "month": time.month,
        "weekday": time.weekday(),
    }


def _random_weather(rng: random.Random) -> dict:
    means = dict(zip(MEASURES, (12, 6, 70, 1, 180, 15, 25, 1010, 2)))
    return {name: round(mean + rng.uniform(-4, 4), 1) for name, mean in means.items()}


def hourly_obs(rng: random.Random) -> list[dict]:
    def make_row(city: str, hours: int, **overrides: float | None) -> dict:
        return {
            "city": city,
            **_calendar_fields(START + timedelta(hours=hours)),
            **_random_weather(rng),
            **overrides,
        }

    rows = [
        make_row(HOT_KEY_CITY, hours)
        for hours in [*range(20), *range(23, 30), 900, 9000]
    ]
    rows += [rows[3]] * 25 + [
        make_row(HOT_KEY_CITY, 5),
        make_row(HOT_KEY_CITY, 5, temp=None),
        make_row(HOT_KEY_CITY, 30, temp=99.9, snow=3.0),
    ]
    rows += [
        make_row(HOT_KEY_CITY, 31 + index, coco=code)
        for index, code in enumerate([-0.5, 61.9, -3.0, 1e30, NAN, None])
    ]
    rows += [
        make_row(QUOTED_CITY, hours, temp=0.1, pres=None, wpgt=NAN, tsun=float(hours))
        for hours in range(7)
    ]
    rows += [
        make_row("Blank", 0, **dict.fromkeys(MEASURES, missing))
        for missing in (None, NAN)
    ]
    rows += [make_row("Frozen", hours, temp=-60.0 - hours) for hours in range(3)]
    rows += [
        make_row("vorrowmere", 0),
        make_row("Pair", 0),
        make_row("Pair", 1),
        make_row("\U0001d518nder", 0),
        make_row("Ｕnder", 0),
    ]
    rng.shuffle(rows)
    return rows


def city_files(rng: random.Random) -> list[dict]:
    header = ",".join(["time", *MEASURES])
    valid_lines = [
        ",".join(
            [
                str(START + timedelta(hours=hours)),
                *map(str, _random_weather(rng).values()),
            ]
        )
        for hours in range(2, 40)
    ]
    edge_case_times = [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10",
        " 2024-03-10 01:00:00",
        "",
    ]
    edge_case_times += [
        "2024-03-10 01:00:00Z",
        "2024-3-1 01:00:00",
        "2024-03-10T02:00:00",
    ]
    edge_case_numbers = [
        "calm",
        "1.2.3",
        "Infinity",
        "nan",
        " 1",
        "1d",
        "0x10",
        "-",
        "NaN",
        "",
        "-.5",
        "+7.",
        "1e1",
    ]
    files = [
        (
            HOT_KEY_CITY,
            "10:00",
            "\n".join([header, *valid_lines, "", valid_lines[0], header]) + "\n",
        ),
        (
            HOT_KEY_CITY,
            "10:00",
            "temp,qc,time\r\n11,x,2024-03-10 01:00:00\r\n\r\n,y,2024-03-10 01:00:00\r\n1,2\r\n1,2,3,4",
        ),
        (
            HOT_KEY_CITY,
            "09:00",
            "time,temp\n2024-03-10 01:00:00,5\n2023-12-31 23:00:00,13\n \n",
        ),
        (
            QUOTED_CITY,
            "11:00",
            "time,temp\n" + "\n".join(f"{time},12" for time in edge_case_times),
        ),
        (
            "New",
            "11:00",
            "time,temp,hour\n"
            + "\n".join(
                f"2024-04-01 00:00:00,{text},noon" for text in edge_case_numbers
            ),
        ),
        ("New", "12:00", "temp,rhum\n1,2\n"),
        ("New", "12:00", ",".join(["time", *reversed(FEATURES)])),
        ("New", "12:00", "time,extra,,extra\n"),
        ("Empty", "12:00", ""),
    ]
    return [
        {
            "file_id": index - 1,
            "city": city,
            "delivered_at": instant(f"2024-04-02T{time}"),
            "content": content,
        }
        for index, (city, time, content) in enumerate(files)
    ]


def training_rows(rng: random.Random) -> list[dict]:
    """Build rows where gusts are constant, precipitation is constant per city, and some cities have fewer rows than features."""
    rows = []
    row_counts = {
        HOT_KEY_CITY: 150,
        QUOTED_CITY: 40,
        "Alder": 6,
        "alder": 3,
        "Pair": 3,
        "Single": 1,
        "\U0001d518": 20,
        "Ｕ": 25,
    }
    for city_index, (city, row_count) in enumerate(row_counts.items()):
        series = [
            {**_random_weather(rng), "wpgt": 0.3, "prcp": city_index / 10}
            for _ in range(row_count)
        ]
        for index, (reading, next_reading) in enumerate(zip(series, [*series[1:], {}])):
            time = datetime(2021, 1, 20) + timedelta(hours=index // 2 * 17)
            rows.append(
                {
                    "city": city,
                    **_calendar_fields(time),
                    **reading,
                    **{f"target_{t}": next_reading.get(t) for t in TARGETS},
                }
            )
    rows[4]["target_rhum"] = rows[9]["target_temp"] = None
    rng.shuffle(rows)
    return rows


def model_weights(rng: random.Random) -> list[dict]:
    terms = [(term, None) for term in ["intercept", *FEATURES]] + [
        ("city", HOT_KEY_CITY),
        ("city", QUOTED_CITY),
    ]
    serving_weights = [
        {
            "version": "v2",
            "target": target,
            "term": term,
            "city": city,
            "weight": rng.uniform(-0.2, 0.2),
        }
        for target in TARGETS
        for term, city in terms
        if (target, city) != ("pres", QUOTED_CITY)
    ]
    duplicate_weights = [{**row, "version": "copy of/v2"} for row in serving_weights]
    non_city_weights = [
        {**row, "version": "v1"} for row in serving_weights if row["term"] != "city"
    ]
    incomplete_weights = [{**row, "version": "v3"} for row in serving_weights[3:20]]
    return (
        serving_weights
        + duplicate_weights
        + non_city_weights
        + incomplete_weights
        + [{"version": "v4", "target": "snow", "term": "city", "weight": 1.0}]
    )


def make_live_response_body(
    temp: object = 10.5,
    humidity: object = 60,
    weather_id: object = 800,
    **overrides: object,
) -> str:
    main = {"temp": temp, "humidity": humidity, "pressure": 1001}
    return json.dumps({"weather": [{"id": weather_id}], "main": main, **overrides})


def live_payloads(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "<html>",
        "null",
        "12",
        f"[{make_live_response_body()}]",
        make_live_response_body()[:-1],
        make_live_response_body() + "}",
    ]
    bodies += [
        make_live_response_body() + " trailing",
        make_live_response_body() * 2,
        f"{make_live_response_body()},{make_live_response_body()}",
        '{"cod": 404}',
        "{}",
    ]
    bodies += [
        make_live_response_body().replace('"', "'"),
        f"\n {json.dumps(json.loads(make_live_response_body()), indent=2)}\n",
    ]
    bodies += [
        make_live_response_body(temp)
        for temp in ("12", "NaN", None, True, [1], -237.7, 285.15, 1e-7)
    ]
    bodies += [
        make_live_response_body(humidity=0),
        make_live_response_body(humidity=-5),
        make_live_response_body(weather=[]),
        make_live_response_body(weather={"id": 800}),
    ]
    bodies += [
        make_live_response_body(weather=[{"id": 500}, "x"]),
        make_live_response_body(weather=[{}, {"id": 500}]),
        make_live_response_body(main=3),
    ]
    bodies += [
        make_live_response_body(weather_id=code)
        for code in ("800", None, 199, 200, 299, 300, 400, 599, 600, 799, 801, 900)
    ]
    bodies += [
        make_live_response_body(
            wind={"speed": "5", "gust": None, "deg": True}, rain={"1h": 0.25}
        ),
        make_live_response_body(wind="calm"),
    ]
    fetches = [
        (QUOTED_CITY, f"2024-12-31T23:{minute:02d}:00", body)
        for minute, body in enumerate(bodies)
    ]

    # Fetch times around the hour boundaries of predictions issued at 05:00:00 and 05:30:00.
    boundary_times = [
        "04:59:59",
        "05:00:00",
        "05:30:00.5",
        "06:00:00",
        "06:00:00",
        "06:00:00.000001",
        "06:30:00.000001",
    ]
    fetches += [
        (
            HOT_KEY_CITY,
            f"2024-03-10T{time}",
            make_live_response_body(index, wind={"speed": 2}),
        )
        for index, time in enumerate(boundary_times)
    ]
    fetches += [
        (HOT_KEY_CITY, "2024-03-10T06:00:00", None),
        ("Lone", "2024-03-10T05:00:00", make_live_response_body()),
    ]
    for _ in range(60):
        time = datetime(2024, 12, 31, 21) + timedelta(minutes=rng.randrange(0, 360, 5))
        fetches.append(
            (
                rng.choice([HOT_KEY_CITY, HOT_KEY_CITY, HOT_KEY_CITY + " "]),
                time.isoformat(),
                make_live_response_body(rng.randrange(30)),
            )
        )

    rows = [
        {
            "payload_id": payload_id,
            "city": city,
            "fetched_at": instant(time),
            "landed_at": instant(time)
            + timedelta(seconds=rng.choice([1, 3600, 3601, 400_000])),
            "payload": body,
        }
        for payload_id, (city, time, body) in zip(
            rng.sample(range(-5, 500), len(fetches)), fetches
        )
    ]
    rows += rows[::7] + [rows[-1]] * 50
    rng.shuffle(rows)
    return rows


def prediction_log(rng: random.Random) -> list[dict]:
    def make_row(city: str, timestamp: str, **overrides: float | None) -> dict:
        predicted_and_actual = {
            name: round(rng.uniform(0, 20), 3)
            for name in PREDICTED_COLUMNS + ACTUAL_COLUMNS
        }
        current = dict(zip(CURRENT_COLUMNS, _random_weather(rng).values()))
        return {
            "city": city,
            "timestamp": timestamp,
            **current,
            **predicted_and_actual,
            **overrides,
        }

    null_actuals = dict.fromkeys(ACTUAL_COLUMNS)
    issue_times = [
        "02:30:00",
        "04:00:00",
        "05:00:00",
        "05:00:00",
        "05:30:00",
        "06:00:00",
        "06:30:00",
        "06:31:00",
    ]
    rows = [
        make_row(HOT_KEY_CITY, f"2024-03-10T{time}", **null_actuals)
        for time in issue_times
    ]
    rows += [make_row("Lone", "2024-03-10T05:00:00", **null_actuals)]
    rows += [
        make_row(
            HOT_KEY_CITY, "2024-03-10T05:00:00", **{**null_actuals, "actual_hum": 3.0}
        )
    ]
    rows += [
        make_row(city, f"2024-12-31T23:{m}:00", **null_actuals)
        for city in (HOT_KEY_CITY, QUOTED_CITY)
        for m in (10, 30, 59)
    ]
    rows += [
        make_row(
            HOT_KEY_CITY, (datetime(2023, 12, 25) + timedelta(hours=15 * n)).isoformat()
        )
        for n in range(40)
    ]
    rows += [
        make_row(
            "All",
            f"2025-01-01T00:{m}:00",
            pred_temp=0.1,
            actual_temp=0.1,
            actual_hum=0.1,
        )
        for m in (10, 20, 30)
    ]
    for null_column in ("current_dwpt", "current_temp", "pred_hum"):
        rows.append(make_row(QUOTED_CITY, "2024-04-01T00:00:00", **{null_column: None}))
    rows += [
        make_row(
            QUOTED_CITY, "2024-04-08T00:00:00", current_coco=None, pred_temp=-0.125
        )
    ] * 7
    return [
        {"id": prediction_id, **row}
        for prediction_id, row in zip(rng.sample(range(1, 100), len(rows)), rows)
    ]


def actual_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "prediction_id": rng.choice([7, 7, -1, 10**12, *range(1, 100, 9)]),
            "recorded_at": instant(f"2025-01-0{rng.randint(1, 3)}T00:00"),
            **{name: rng.choice([None, rng.random()]) for name in ACTUAL_COLUMNS},
        }
        for update_id in range(40)
    ]
    return rng.sample(rows + rows[::3], 54)


def places(rng: random.Random) -> list[dict]:
    entries = [
        (HOT_KEY_CITY, None),
        ("VORROWMERE ", 0.5),
        (HOT_KEY_CITY, 0.5),
        ("Ölven", None),
        ("Olven", 0.1),
        ("Null Isle", 0.0),
    ]
    entries += [(" ", 1.0), (HOT_KEY_CITY, 0.2), ("Port  Quen", 0.3)]
    return [
        {
            "place_id": index,
            "city": city,
            "latitude": index - 5.0,
            "longitude": 5.0 - index,
            "importance": importance,
        }
        for index, (city, importance) in enumerate(entries)
    ]


def forecast_requests(rng: random.Random) -> list[dict]:
    city_texts = [
        HOT_KEY_CITY,
        " vorrowmere\t",
        "ÖLVEN　",
        "olven",
        "null isle",
        "Port Quen",
        "Nowhere",
        " \t",
        "",
        None,
    ]
    days = [
        None,
        "2024-03-10",
        "2024-03-11",
        "2024-03-20",
        "2024-02-30",
        "2024-3-10",
        "2024-03-10 ",
        "",
    ]
    times = [
        "2024-03-08T00:00",
        "2024-03-09T12:00",
        "2024-03-09T12:30",
        "2024-03-30T00:00",
    ]
    requests = [
        (text, day, time) for text in city_texts[:3] for day in days for time in times
    ]
    requests += [(text, day, times[-1]) for text in city_texts[3:] for day in days[:2]]
    return [
        {
            "request_id": index,
            "requested_at": instant(time),
            "city_text": text,
            "day_text": day,
        }
        for index, (text, day, time) in enumerate(requests)
    ]


def forecast_payloads(rng: random.Random) -> list[dict]:
    kinds = {
        "daily": (
            schemas.DAILY_VARIABLES,
            ["2024-03-11", "2024-03-09", "2024-03-10", "2024-04-01"],
        ),
        "hourly": (
            schemas.HOURLY_VARIABLES,
            [f"2024-03-{t}:00" for t in ("11T00", "11T01", "10T01", "10T02")],
        ),
    }
    rows = []
    for kind, (variables, times) in kinds.items():

        def make_body(timestamps: list = times, **overrides: object) -> str:
            values = {
                name: [rng.choice([None, 3, 7.5, rng.random()]) for _ in timestamps]
                for name in variables
            }
            return json.dumps(
                {"elevation": 1, kind: {"time": timestamps, **values, **overrides}}
            )

        winds = {"windspeed_10m": [4, 4, 4, 4], "winddirection_10m": [350, 10, 90, 270]}
        valid_responses = [
            (1, "09T06:00", make_body()),
            (1, "09T12:00", make_body(**winds)),
            (1, "09T12:00", make_body(times[2:])),
        ]
        valid_responses += [
            (0, "09T06:00", make_body()),
            (3, "09T12:15", make_body()),
            (99, "09T06:00", make_body()),
        ]
        invalid_bodies = [
            None,
            make_body()[:-1],
            '{"error": true}',
            make_body([]),
            make_body([*times[:3], None]),
            make_body(["2024-02-30"]),
        ]
        invalid_bodies += [
            make_body([times[0] + ":00"]),
            *(
                make_body(**{variables[2]: invalid_value})
                for invalid_value in (None, 5, [1])
            ),
        ]
        for place_id, time, payload in valid_responses + [
            (1, "09T12:20", body) for body in invalid_bodies
        ]:
            fetch_metadata = {
                "place_id": place_id,
                "kind": kind,
                "fetched_at": instant(f"2024-03-{time}"),
            }
            rows.append(
                {"response_id": len(rows), **fetch_metadata, "payload": payload}
            )
    return rng.sample(rows + rows[::2], len(rows) * 3 // 2)


def series_responses(rng: random.Random) -> list[dict]:
    values = [1.0, None, NAN]
    cases = [
        (0, 10800, 3600, values, values),
        (-10, 7191, 3600, values, values),
        (0, 7200, 3600, values, values),
    ]
    cases += [
        (0, 10801, 3600, values, values),
        (0, 3, 1, values, None),
        (0, 3, 1, values, [1.0]),
        (0, 3, 0, values, values),
    ]
    cases += [
        (3, 0, -1, values, values),
        (5, 5, 1, [], []),
        (5, 0, 1, [], []),
        (5, 0, 1, values, values),
        (0, 3, 1, [], []),
    ]
    columns = ["start_epoch", "end_epoch", "step_seconds", *schemas.SERIES_VARIABLES]
    return [
        {
            "series_id": index,
            "fetched_at": instant(f"2024-03-{index + 1:02d}T00:00"),
            "latitude": 0.0,
            "longitude": 0.0,
            "elevation": rng.choice([None, 0.0]),
            "utc_offset_seconds": rng.choice([0, 3600]),
            **dict(zip(columns, case)),
        }
        for index, case in enumerate(cases)
    ]


def write(output_dir: str) -> None:
    builders = [
        hourly_obs,
        city_files,
        training_rows,
        model_weights,
        live_payloads,
        prediction_log,
    ]
    builders += [
        actual_updates,
        places,
        forecast_requests,
        forecast_payloads,
        series_responses,
    ]
    for builder in builders:
        write_table(output_dir, builder.__name__, builder(random.Random(7)))
