"""Small tables of edge cases: nulls, duplicates, ties, hot keys and boundary values.

All data is synthetic, including the malformed CSV lines and JSON bodies.
"""

import json
import random
from datetime import datetime, timedelta

from shoptally.schemas import EVENT_TYPES, RECORDED_SETTINGS, RUN_COLUMNS
from shoptally.sources.event_csv import HEADER
from shoptally.sources.synthetic import DOCUMENTED_VALUES
from tests.support import event_time_at

ALLOWED_VALUES = [
    {"field_name": field, "allowed_value": value}
    for field, values in DOCUMENTED_VALUES.items()
    for value in values
]

# Near midnight, both New York DST transitions, the holdout cutoff and the year boundaries.
START_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 3, 23, 40),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 4, 1, 23, 59, 59),
    datetime(2024, 9, 30, 23, 30),
    datetime(2024, 11, 3, 0, 50),
    datetime(2024, 12, 30),
]
TIME_OFFSETS = [
    0,
    0,
    1,
    60,
    61,
    599,
    600,
    601,
    1200,
    1800,
    1801,
    3600,
    3601,
    5402,
    86400,
    86401,
    604800,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T10:00:00",
    "2024-06-01 10:00:00",
    "2024-06-01T24:00:00",
    "2024-06-01T10:00:00Z",
    "2024-6-1T10:00:00",
    "2024-06-01T10:00:00\n",
    "2024-06-01T10:00:60",
]
COUNTRIES = ["RU"] * 6 + ["US"] * 4 + ["DE", "de", " US", "DE ", "", "None", "РУ", None]
CATEGORIES = (
    ["books"] * 8
    + ["toys"] * 5
    + [
        "Books",
        "booKs",
        "toys\xa0",
        "",
        None,
        'a "b", c\\',
        "line\nbreak",
        "ｔｏｙｓ",
        "🎁",
        "x" * 2000,
    ]
)
PRICES = [None, 0.0, -0.0, -1.0, 0.01, 0.1, 0.2, 19.99, 1000.0, 1000.01, 2_500_000.55]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(2500)]
    events += (
        rng.choices(events, k=100)
        + [events[0] | {"id": 77}] * 60
        + [dict.fromkeys(events[0])] * 2
    )
    rng.shuffle(events)
    return {
        "event_log": events,
        "event_deliveries": _random_deliveries(rng, events),
        "event_csv_lines": _random_csv_lines(rng),
        "run_files": _random_run_files(rng),
        "run_ledger": _random_ledger(rng),
        "app_events": events[::2],
        "event_restatements": _random_deliveries(rng, events),
        "allowed_values": [
            *ALLOWED_VALUES,
            {"field_name": "country", "allowed_value": "de"},
        ],
    }


def _maybe_edge_case(rng: random.Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_event(rng: random.Random) -> dict:
    base_id = rng.choice([-400, 0, 65_000, 2**24 - 300, 2**40, 2**44 - 200])
    event_time = event_time_at(
        rng.choice(TIME_OFFSETS) + rng.choice(TIME_OFFSETS[:8]), rng.choice(START_TIMES)
    )
    return {
        "id": _maybe_edge_case(rng, 0.06, [None, 77], base_id + rng.randrange(700)),
        "user_id": _maybe_edge_case(
            rng, 0.4, [1] * 8 + [None, 0, -1, 63, 2**40], rng.randrange(2, 200)
        ),
        "event_type": _maybe_edge_case(
            rng, 0.05, [None, "", "Purchase"], rng.choice(EVENT_TYPES)
        ),
        "product_id": _maybe_edge_case(
            rng, 0.4, [1, 1, 1, 2, None, 0], rng.randrange(3, 40)
        ),
        "category": rng.choice(CATEGORIES),
        "price": _maybe_edge_case(rng, 0.4, PRICES, rng.randrange(1, 30_000) / 100),
        "country": rng.choice(COUNTRIES),
        "event_time": _maybe_edge_case(rng, 0.05, INVALID_TIMESTAMPS, event_time),
    }


def _random_deliveries(rng: random.Random, events: list[dict]) -> list[dict]:
    rows, source_events = [], events[:150]
    for arrival_id in rng.sample(range(10_000), 400):
        original_event, new_event = rng.choice(source_events), _random_event(rng)
        columns = rng.sample(sorted(new_event), rng.choice([0, 0, 1, 2, 8]))
        updates = {name: new_event[name] for name in columns}
        delay = timedelta(hours=rng.choice([-1, 72]), seconds=rng.choice(TIME_OFFSETS))
        arrival = {"arrival_id": arrival_id, "batch_no": rng.choice([-1, 0, 2, 10])}
        rows.append(
            arrival
            | {"received_at": rng.choice(START_TIMES) + delay}
            | original_event
            | updates
        )
    return rows


def _random_csv_lines(rng: random.Random) -> list[dict]:
    columns = HEADER.split(",")
    headers = [
        HEADER,
        HEADER,
        HEADER.upper(),
        "\ufeff" + HEADER,
        ",".join(f'"{name}"' for name in columns),
        ",".join(reversed(columns)),
        HEADER + ",",
        HEADER.replace(",", ", "),
        ",".join(columns[:3]),
        '"id,user_id",x',
        "1,2,view,3,books,4.5,RU,2024-01-01T00:00:00",
    ]
    integer_cases = ["", '""', "+5", "-5", "007", " 5", "5.0", "1e2", "x", '"12"']
    integer_cases += ["2147483648", "9" * 20]
    price_cases = ["", "1e2", "-.5", "5.", "1E-2", '"1,5"', "12f", "3d", "0x1p3"]
    price_cases += ["NaN", "Infinity", "1e999"]
    non_data_lines = ["", "   ", " \t", "\x1a", HEADER, "# upload stopped", ",,,,,,,"]
    string_cases = [
        "",
        '""',
        " RU",
        '"a, b"',
        "a\\",
        '"a\\"',
        "книги",
        "None",
        "#1",
        "null",
    ]

    def random_line() -> str:
        ids = [
            _maybe_edge_case(rng, 0.1, integer_cases, str(rng.randrange(50)))
            for _ in range(3)
        ]
        event_time = _maybe_edge_case(
            rng,
            0.1,
            ["", "2024-02-30T10:00:00"],
            event_time_at(0, rng.choice(START_TIMES)),
        )
        category, country = (
            _maybe_edge_case(rng, 0.3, string_cases, default)
            for default in ("books", "RU")
        )
        price = _maybe_edge_case(rng, 0.2, price_cases, str(rng.randrange(9999) / 100))
        fields = [
            *ids[:2],
            "view",
            ids[2],
            category,
            price,
            country,
            event_time,
            "",
            "extra",
        ]
        data_line = ",".join(fields[: _maybe_edge_case(rng, 0.15, [1, 4, 7, 9, 10], 8)])
        return _maybe_edge_case(rng, 0.08, non_data_lines, data_line)

    files = [
        [HEADER],
        ["", "  "],
        ["", " ", HEADER, random_line(), "", random_line()],
        [HEADER] + [random_line()] * 300,
    ]
    files += [["\t", HEADER, random_line()], ["\x00 ", HEADER, random_line()]]
    files += [[header, *(random_line() for _ in range(120))] for header in headers]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, {4: 0, 5: 40}.get(file_id, 1))
    ]
    rng.shuffle(rows)
    return rows


def _random_run_record(rng: random.Random) -> dict:
    def random_rollup(dimension: str) -> list[dict] | None:
        revenues = [
            None,
            0.0,
            1234567.509,
            1234567.52,
            0.125,
            2.675,
            -0.004,
            1e15 + 0.125,
        ]
        entries = [
            {
                dimension: rng.choice(["RU", "US", "us", "", None, "None", "a|b"]),
                "events": _maybe_edge_case(rng, 0.15, [None, 3, 4_000_000_000], 1000),
                "unique_users": _maybe_edge_case(rng, 0.15, [None, 0, 1001], 10),
                "revenue": _maybe_edge_case(rng, 0.4, revenues, 1234567.5),
            }
            | ({"avg_price": rng.random()} if dimension == "country" else {})
            for _ in range(rng.randrange(6))
        ]
        return _maybe_edge_case(rng, 0.15, [None], entries)

    masters = ["local[*]", "local", "spark://host:7077", "yarn"]
    masters += ["yarn ", "LOCAL", "<default>", None]
    durations = [None, 0.0, 15.0, 0.125]
    config_values = [
        "2",
        "8",
        "16",
        "008",
        "1234567890",
        "8\n",
        "4g",
        "<default>",
        None,
    ]
    config = {
        name: rng.choice(config_values)
        for name in RECORDED_SETTINGS
        if rng.random() < 0.9
    }
    config["spark.master"] = rng.choice(masters)
    return {
        "mode": rng.choice(
            ["local"] * 4 + ["cluster", "cluster", "yarn", "Cluster", "other", "é"]
        ),
        "master": rng.choice(masters),
        "input": rng.choice(["a.csv"] * 4 + ["A.csv", None]),
        "wall_clock_sec": _maybe_edge_case(
            rng, 0.3, durations, rng.randrange(9**6) / 100
        ),
        "total_rows": rng.choice([None, 0, 2000, 3000, 5_000_000_000]),
        "effective_config": _maybe_edge_case(rng, 0.1, [None], config),
        "by_country": random_rollup("country"),
        "by_category": random_rollup("category"),
    }


def _random_results_dir(rng: random.Random) -> str:
    return _maybe_edge_case(
        rng, 0.35, ["results/shared"], f"results/{rng.randrange(50)}"
    )


def _random_run_files(rng: random.Random) -> list[dict]:
    files = {}
    for _ in range(400):
        record = {
            name: value
            for name, value in _random_run_record(rng).items()
            if rng.random() < 0.95
        }
        body = json.dumps(
            record | {"note": {"mode": 1}}, indent=2, ensure_ascii=rng.random() < 0.5
        )
        edge_case_bodies = [
            "",
            " ",
            "null",
            "5",
            "{}",
            '{"mode": null}',
            body[:-1],
            body[: len(body) // 2],
            f"[{body}]",
            body + body,
            f"{body},{body}",
            body + "]",
            body + " x",
            f"\n{body}\n",
            "{'mode': 'local'}",
        ]
        epoch = rng.randrange(10 ** rng.choice([2, 3, 10, 19]))
        stem = f"{rng.choice(['local', 'cluster'])}_{epoch}"
        suffix = _maybe_edge_case(
            rng, 0.15, [".JSON", ".json.bak", " copy.json", ".json\n"], ".json"
        )
        files[_random_results_dir(rng), stem + suffix] = _maybe_edge_case(
            rng, 0.2, edge_case_bodies, body
        )
    return [
        {"results_dir": directory, "file_name": name, "body": body}
        for (directory, name), body in files.items()
    ]


def _random_ledger(rng: random.Random) -> list[dict]:
    runs = [
        {"results_dir": _random_results_dir(rng)}
        | {
            "finished_at": rng.choice(START_TIMES[:3])
            + timedelta(seconds=rng.choice(TIME_OFFSETS))
        }
        | {RUN_COLUMNS[name]: value for name, value in _random_run_record(rng).items()}
        for _ in range(480)
    ]
    runs += rng.choices(runs[:15], k=20)
    return [
        run | {"run_id": run_id}
        for run, run_id in zip(runs, rng.sample(range(10_000), 500))
    ]
