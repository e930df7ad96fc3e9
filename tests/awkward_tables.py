"""Small input tables of edge-case rows. All names, values and corrupt records are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quaywork.queries.workspace import INPUT_SCHEMAS

LEAST, GREATEST = -(2**63), 2**63 - 1

_NAMES = [
    "Ada",
    "ada ",
    "\tADA",
    "Bo",
    "Élan",
    "éLAN",
    "砚𠮷",
    "￮",
    "unknown",
    "",
    " ",
    "\\N",
]
_TEXTS = [
    *_NAMES,
    "a,b",
    'say "hi"',
    "back\\slash",
    '"',
    "#1",
    "null",
    "x ",
    "y\x85",
    "z" * 3000,
]
_ID_TEXTS = [
    "",
    "007",
    "+7",
    "-0",
    " 7",
    "7 ",
    "7.0",
    "7\x85",
    "x",
    "٧",
    str(GREATEST),
    str(2**63),
]
_AGE_TEXTS = [
    "30",
    "30",
    "30",
    "31",
    "",
    "-1",
    "32767",
    "32768",
    "3e1",
    "\\N",
    '"30"',
    '""',
]
_NUMBER_TEXTS = ["", "\\N", "007", "+8", "6.7", "-0.5", "9.0", " 7 ", "1e3", "T1"]
_NUMBER_TEXTS += [str(LEAST), str(2**63)]
_AMOUNT_TEXTS = ["1.5", "1.50", "20", "-3.25", " 4 ", "2E1", "-0", "0"]
_AMOUNT_TEXTS += ["", "\\N", "$5", "inf", "\t6"]
_DATES = [
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-03-05",
    "2023-12-31",
    "2042-01-19",
]
_MALFORMED_DATES = ["2023-02-29", "2024-3-1", " 2024-03-01", "0000-00-00", ""]
_MALFORMED_DATES += ["0001-01-01", "1500-06-01", "1582-10-10", "9999-12-31"]
_AMOUNTS = [
    1.5,
    20.0,
    -3.25,
    0.0,
    -0.0,
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
]
_FILES = [
    "custs_030124",
    "custs_123123",
    "custs_022924",
    "custs_030524",
    "custs_022923",
    "custs_030124.tmp",
    "_hidden",
    ".dot",
    "a b+c%20=[*]{é}:",
]
_LOAD_DATES = [
    "2023-12-31",
    "2024-01-31",
    "2024-02-01",
    "2024-02-23",
    "2024-02-24",
    "2024-03-01",
]
_START = datetime(2024, 2, 28)


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def write_edge_case_tables(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    history = _make_history(rng)
    tables = {
        "cust_drop_lines": _assign_line_ids(rng, _make_customer_lines(rng)),
        "txn_drop_lines": _assign_line_ids(rng, _make_transaction_lines(rng, history)),
        "cust_snapshot_lines": _assign_line_ids(rng, _make_snapshot_lines(rng)),
        "cust_master": [_make_customer(rng) for _ in range(60)] + [(None,) * 5] * 2,
        "txn_history": history,
        "txn_replica": _make_replica(history),
        "run_calendar": [
            (9, datetime(2023, 12, 30, 1)),
            (8, datetime(2023, 12, 31, 23, 59, 59, 999999)),
            (4, datetime(2024, 3, 1, 6)),
            (3, datetime(2024, 3, 1, 6)),
            (5, datetime(2024, 3, 2)),
            (2, datetime(2024, 3, 3, 12)),
            (7, datetime(2024, 3, 4, 12)),
            (6, datetime(2024, 3, 5, 23, 59, 59, 500000)),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _assign_line_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    line_ids = sorted(rng.sample(range(-(2**61), 2**61), len(rows)))
    return [(line_id, *row) for line_id, row in zip(line_ids, rows, strict=True)]


def _random_arrival_time(rng: random.Random) -> datetime:
    return _START + timedelta(
        days=rng.randrange(7), minutes=rng.choice([0, 59.99, 60, 1439.99])
    )


def _random_skewed_key(rng: random.Random, other_keys: list):
    return 7 if rng.random() < 1 / 3 else rng.choice(other_keys)


def _make_customer(rng: random.Random) -> tuple:
    texts = [*_TEXTS, None, "two\nlines", "end\n", "a\r\nb"]
    ids = [None, LEAST, GREATEST, *range(25)]
    age = rng.choice([None, -1, 15, 16, 30, 31, 110, 111])
    return (
        _random_skewed_key(rng, ids),
        rng.choice(texts),
        rng.choice(texts),
        age,
        rng.choice(texts),
    )


def _format_csv_field(rng: random.Random, text: str) -> str:
    if "," in text or text.startswith('"') or rng.random() < 0.2:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return text


def _make_customer_lines(rng: random.Random) -> list[tuple]:
    def make_line() -> str:
        customer_id = _random_skewed_key(rng, range(40))
        field_rng = random.Random(customer_id) if rng.random() < 0.5 else rng
        fields = [
            rng.choice(_ID_TEXTS) if rng.random() < 0.15 else str(customer_id),
            _format_csv_field(rng, field_rng.choice(_NAMES)),
            _format_csv_field(rng, field_rng.choice(_TEXTS)),
            field_rng.choice(_AGE_TEXTS),
            _format_csv_field(rng, field_rng.choice(_TEXTS)),
        ]
        suffixes = ["", "", "", "", "", "", "", ",", ",vip", ",a,b"]
        full_line = ",".join(fields) + rng.choice(suffixes)
        truncated_line = ",".join(fields[:4]) + rng.choice(
            [',"', ',"cut, sho', ',"a\\', ""]
        )
        return rng.choices(
            [full_line, truncated_line, "", " \t", ",,,,", "one"], [40, 4, 1, 1, 1, 1]
        )[0]

    rows = [
        (name, _random_arrival_time(rng), make_line())
        for name in _FILES
        for _ in range(70)
    ]
    rows += [("custs_030224", _random_arrival_time(rng), blank) for blank in ("", "  ")]
    rows += [
        ("custs_030324", _random_arrival_time(rng), text)
        for text in ("", "one", ",b", '""', " ,c")
    ]
    rows += [
        ("custs_010224", _random_arrival_time(rng), f"{n},Ada,Bo,{n % 9},")
        for n in range(60)
    ]
    return rows


def _make_history(rng: random.Random) -> list[tuple]:
    txn_numbers = [None, GREATEST, GREATEST - 2, -1, 0, 63, 64, 2**40]
    txn_numbers += [*range(-70, 200, 3), *range(60, 70)]
    texts = [None, "", " ", "a", "A", "a ", "￮", "𠮷"]

    def make_row(load_dt: str) -> tuple:
        amount = rng.choice([rng.choice(_AMOUNTS), round(rng.paretovariate(0.9), 2)])
        return (
            _random_skewed_key(rng, txn_numbers),
            rng.choice([*_DATES, *_MALFORMED_DATES, None]),
            _random_skewed_key(rng, [None, GREATEST, *range(45)]),
            amount,
            rng.choice(texts[:3]),
            *rng.choices(texts, k=3),
            rng.choice(["cash", "credit", " CASH", "Credit\t", "", None, "gift"]),
            load_dt,
        )

    rows = [
        make_row(load_dt)
        for load_dt in _LOAD_DATES
        for _ in range(rng.randrange(30, 90))
    ]
    first_day_rows = [row for row in rows if row[-1] == _LOAD_DATES[0]]
    rows += [(*row[:-1], "2024-01-01") for row in first_day_rows] * 2
    rows += [(None,) * 9 + ("2024-02-10",)] * 6 + [
        (1,) + (None,) * 8 + ("2024-02-10",)
    ] * 9
    return rows + [
        (n, "a", n, 0.0, None, "b", "c", "d", "e", "2024-02-11") for n in (1, 2)
    ]


def _make_replica(history: list[tuple]) -> list[tuple]:
    def replicate_row(row: tuple) -> list[tuple]:
        txnno, txndate, custno, amount, category, product, *rest = row
        return {
            "2024-01-31": [],
            "2024-02-01": [row, row],
            "2024-02-11": [(txnno, txndate, custno, amount, product, category, *rest)],
            "2024-02-23": [
                (txnno, txndate or None, custno or 1, amount, category, product, *rest)
            ],
            "2024-02-24": [
                (txnno, txndate, custno, -amount if amount == 0 else amount, *row[4:])
            ],
        }.get(row[-1], [row])

    return [copy for row in history for copy in replicate_row(row)] + [
        (*history[0][:-1], "2024-04-01")
    ]


def _make_transaction_lines(rng: random.Random, history: list[tuple]) -> list[tuple]:
    def make_line() -> str:
        fields = [
            (
                rng.choice(_NUMBER_TEXTS)
                if rng.random() < 0.2
                else str(_random_skewed_key(rng, range(-80, 220)))
            ),
            rng.choice([*_DATES, *_DATES, *_MALFORMED_DATES, "\\N"]),
            (
                rng.choice(_NUMBER_TEXTS)
                if rng.random() < 0.2
                else str(_random_skewed_key(rng, range(45)))
            ),
            rng.choice(_AMOUNT_TEXTS),
            rng.choice(["a", "", "\\N", '"\\N"', " a"]),
            rng.choice(["b", "b", '"b, large"', '"b, 12\\" wide"', 'b 9"', '"b']),
            *rng.choices(["c", "", "\\N", "砚"], k=3),
            "extra",
        ]
        loaded_row = rng.choice(history)[:9]
        resent_line = ",".join(
            "\\N" if value is None else str(value) for value in loaded_row
        )
        new_line = ",".join(fields[: rng.choice([1, 4, 9, 9, 9, 9, 9, 9, 10])])
        return rng.choices([new_line, resent_line, "", " "], [30, 8, 1, 1])[0]

    days = ["2024-02-01", "2024-02-11", "2024-02-29", "2024-03-01", "2024-03-05"]
    rows = [
        (day, _random_arrival_time(rng), make_line()) for day in days for _ in range(60)
    ]
    rows += [("2024-03-05", _random_arrival_time(rng), f"{n},,,,,,,,") for n in (1, 2)]
    return rows + [(day, _random_arrival_time(rng), text) for day, _, text in rows[:30]]


def _make_snapshot_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        " ",
        "{}",
        "null",
        "7",
        '"x"',
        "{'id': 1}",
        '{"id":1',
        '{"id":"1"}',
        '{"id":1.0}',
    ]
    edge_cases += [
        '{"custage":32768}',
        '{"custage":""}',
        '{"id":true}',
        f'{{"id":{2**63}}}',
    ]
    edge_cases += [
        '{"ID":3,"more":{"id":[1]}}',
        '{"_broken":"x"}',
        '{"id":[1]}',
        ' {"id":-0} ',
    ]

    def make_line() -> str:
        fields = list(
            zip(INPUT_SCHEMAS["cust_master"].names, _make_customer(rng), strict=True)
        )
        return json.dumps(dict(rng.sample(fields, 5)), ensure_ascii=rng.random() < 0.5)

    rows = []
    for index, is_complete in enumerate([True, True, False]):
        folder = f"cust_output_json_2023120{index + 1}102030"
        rows += [
            (folder, True, text)
            for text in [*edge_cases, *(make_line() for _ in range(30))]
        ]
        rows.append((folder, is_complete, make_line()))
    return rows + [("cust_output_json_20231101102030", True, "")]
