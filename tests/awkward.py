"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed messages and files.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.support import (
    CSV_HEADER,
    INF,
    SERIES_COMPLETED_MESSAGE,
    NAN,
    at,
    build_bar_message,
    encode_frames,
)

PLAIN_SYMBOLS = ["DAY:AAA", "DAY:BBB", "DAY:CCC", "NIGHT:DDD", "NSE:EEE", "FREE:FFF"]
FUTURES_SYMBOLS = ["NIGHT:OILF", "NIGHT:OILG", "NIGHT:OILH", "NIGHT:OILJ"]
EDGE_CASE_SYMBOLS = [
    "NOCOLON",
    " DAY:pad ",
    'DAY:a,"b"\\',
    "DAY:é😀",
    "day:aaa",
    "DAY:X:Y",
    "#DAY:two\nlines",
]
SYMBOLS = PLAIN_SYMBOLS + FUTURES_SYMBOLS + EDGE_CASE_SYMBOLS
INTERVAL_CODES = "1 3 5 15 30 45 1H 2H 3H 4H 1D 1W 1M".split()
START = at("2024-03-09 23:59:58")


def tables() -> dict[str, list]:
    rng = random.Random(7)
    requests = _generate_requests(rng)
    return {
        "ticks": _generate_ticks(rng),
        "bars": _generate_bars(rng),
        "master_rows": _generate_master_rows(rng),
        "lake_files": _generate_lake_files(rng),
        "requests": requests,
        "captures": _generate_captures(rng, requests),
        "searches": _generate_searches(),
        "instruments": _generate_instruments(),
        "sessions": [
            ("DAY", "America/New_York", 120, 570, 960, 1200),
            ("NIGHT", "Pacific/Auckland", 1020, 1080, 150, 960),
            ("NOCOLON", "Asia/Kathmandu", 570, 570, 960, 960),
        ],
        "splits": [
            ("DAY:AAA", at("2024-02-01 09:30"), 2.0),
            ("DAY:AAA", at("2024-02-01 09:30"), 2.0),
            ("DAY:AAA", at("2024-02-01 09:30"), 4.0),
            ("DAY:AAA", at("2024-03-10 09:30:30"), 0.5),
            ("DAY:AAA", at("2030-01-01"), 2.0),
            ("DAY:BBB", at("2024-09-01"), 1.0),
            ("DAY:BBB", None, 2.0),
            ("NIGHT:OILG", at("2024-08-15"), 8.0),
            *[
                ("DAY:CCC", at("2024-02-10"), invalid_ratio)
                for invalid_ratio in (None, 0.0, -2.0, NAN, INF)
            ],
        ],
        "futures_contracts": [
            ("NIGHT:OILF", "NIGHT:OIL", date(2024, 1, 19)),
            ("NIGHT:OILH", "NIGHT:OIL", date(2024, 3, 10)),
            ("NIGHT:OILG", "NIGHT:OIL", date(2024, 3, 10)),
            ("NIGHT:UNTRADED", "NIGHT:OIL", date(2024, 2, 5)),
            ("NIGHT:OILJ", "NIGHT:OIL", date(2024, 12, 20)),
            ("FREE:FFF", "NIGHT:OIL", None),
            ("NSE:EEE", "NSE:ONE", date(2024, 2, 1)),
        ],
        "watchlist": [(1, symbol) for symbol in SYMBOLS + PLAIN_SYMBOLS]
        + [(2, symbol) for symbol in (*PLAIN_SYMBOLS[:3], "unknown", "DAY:FLAT")],
    }


def _inject_invalid_value(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, -1.0]) if rng.random() < 0.08 else value
    )


def _generate_ticks(rng: random.Random) -> list[tuple]:
    days = [at(day) for day in ("1969-12-31", "2024-02-29", "2024-03-10", "2024-03-11")]
    minutes = [
        0,
        119,
        120,
        149,
        150,
        569,
        570,
        571,
        959,
        960,
        1020,
        1080,
        1199,
        1200,
        1439,
    ]
    rows = []
    for tick_id in rng.sample(range(-500, 5000), 900):
        offset = timedelta(
            minutes=rng.choice(minutes), seconds=rng.choice([0, 0, 30, 59.999999])
        )
        price = _inject_invalid_value(rng, rng.randint(80, 120) / 4)
        size = _inject_invalid_value(rng, float(rng.randint(1, 9)))
        rows.append(
            (
                tick_id,
                rng.choice(SYMBOLS + PLAIN_SYMBOLS),
                rng.choice(days) + offset,
                price,
                size,
            )
        )
    return rows + rows[:40] + rows[:1] * 30


def _generate_bars(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.02) for _ in range(90)]
    rows = []
    for symbol in SYMBOLS:
        price = 64.0
        for day in range(rng.randint(0, 5), rng.randint(70, 90)):
            open_price = price
            price = price * math.exp(market_returns[day] + rng.gauss(0, 0.017))
            high = max(open_price, price) + 1
            low = min(open_price, price) - 1
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                time = at("2023-12-20 09:30") + timedelta(
                    day, hours=rng.choice([0] * 9 + [-7])
                )
                values = (open_price, high, low, price, float(rng.randint(0, 50)))
                rows.append(
                    (
                        time,
                        symbol,
                        *(_inject_invalid_value(rng, value) for value in values),
                    )
                )
    rows += [
        (at("2024-01-01") + timedelta(day), "DAY:FLAT", 3.0, 3.3, 3.0, 3.3, 0.0)
        for day in range(40)
    ]
    for day, close in enumerate([8.0, 6.0, 8.0, 4.0, 4.0, 8.0, 4.0, 16.0, 8.0]):
        rows.append(
            (at("1969-12-28") + timedelta(day), "OLD:TIES", 8.0, 16.0, 4.0, close, 1.0)
        )
    rng.shuffle(rows)
    return [(bar_id, *row) for bar_id, row in enumerate(rows, start=-5)]


def _generate_csv_fields(rng: random.Random) -> list[str]:
    valid_times = [
        "2024-03-15",
        "2024-03-15 00:00:00",
        "2024-03-10 02:30:00",
        "2024-04-01 09:30:00.25",
    ]
    valid_times += [
        "2024-10-09 23:59:59.9999999",
        "2024-10-10",
        "2023-12-31",
        "1500-02-28",
    ]
    invalid_times = [
        "",
        "2023-02-29",
        "2024-03-15T00:00:00",
        " 2024-03-15",
        "2024-03-15 24:00:00",
        "####",
    ]
    invalid_times += ["0000-01-01", "2024-3-5", "datetime"]
    numbers = [
        "1",
        "2.5",
        "2.5",
        "+.5",
        "7.",
        "1.2e+3",
        "",
        "NaN",
        "n/a",
        " 1",
        "1d",
        "0x1p3",
        "١",
    ]
    time = rng.choice(valid_times if rng.random() < 0.8 else invalid_times)
    return [
        time,
        rng.choice([*PLAIN_SYMBOLS[:2], "day:aaa", ""]),
        *rng.choices(numbers, k=5),
    ]


def _generate_master_rows(rng: random.Random) -> list[tuple]:
    lines = [_generate_csv_fields(rng) for _ in range(120)]
    lines += [
        ["2024-05-01", symbol, "1", "2", "3", "4", "5"]
        for symbol in EDGE_CASE_SYMBOLS + EDGE_CASE_SYMBOLS
    ]
    lines += [
        [None] * 7,
        CSV_HEADER.split(","),
        ["2024-06-01", None],
        ["2024-06-02\n", "DAY:AAA"],
    ]
    return [(row_id, rng.choice([1, 2, 7]), *line) for row_id, line in enumerate(lines)]


def _generate_lake_files(rng: random.Random) -> list[tuple]:
    def build_csv(header: str, newline: str = "\n", suffix: str = "") -> str:
        lines = [
            ",".join(_generate_csv_fields(rng)[: rng.choice([7, 7, 7, 3])]) + suffix
            for _ in range(8)
        ]
        return newline.join(["", header, *lines[:4], "", *lines[4:]]) + rng.choice(
            ["", newline]
        )

    early = at("2024-05-01")
    cutoff = at("2024-08-15")
    late = at("2024-09-01")
    csv_template = "datetime,n,x,blank\n2024-03-20,1,1\n2024-03-21 10:00:00,-2,{}\n"
    return [
        ("one/2024/a_2024_03.csv", early, None, build_csv(CSV_HEADER)),
        ("one/2024/b_copy_2024_03.csv", early, None, build_csv(CSV_HEADER, "\r\n")),
        (
            "one/2024/a_2024_04.csv",
            late,
            None,
            build_csv(f"{CSV_HEADER},z,a b,Close,z,", suffix=',1,"q,,4,5'),
        ),
        (
            "one/2023/a_2024_10.csv",
            cutoff,
            None,
            build_csv("symbol,datetime,close,close,year"),
        ),
        ("one/2024/_a:b %41+_2024_05.csv", early, None, build_csv("date,symbol,open")),
        ("one/2024/a_2024_06.csv", early, None, ""),
        ("one/2024/a_2024_07.csv", early, None, "\r\n\n"),
        ("one/2024/a_2024_08.csv", early, cutoff, f"{CSV_HEADER},gone\n"),
        ("one/2024/a_2024_09.csv", late, at("2024-09-02"), build_csv(CSV_HEADER)),
        ("Two-2/2024/t_2024_03.csv", early, None, csv_template.format(2)),
        ("Two-2/2024/u_2024_03.csv", late, None, csv_template.format(2.5)),
        ("old/2020/a_2020_01.csv", early, late, build_csv(CSV_HEADER)),
        ("hollow/2024/a_2024_01.csv", early, None, ""),
        ("one/2024/a_2024_13.csv", early, None, build_csv(CSV_HEADER)),
        ("one/2024/a_2024_03.csv.bak", early, None, build_csv(CSV_HEADER)),
        ("one/2024/deep/a_2024_03.csv", early, None, build_csv(CSV_HEADER)),
        ("../outside//log.txt", early, None, "retried\n"),
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    symbol_specs = [
        (symbol, "OTHER", rng.choice([None, "x", "1"]))
        for symbol in SYMBOLS + PLAIN_SYMBOLS * 3
    ]
    symbol_specs += [
        ("AAA", "DAY", None),
        ("EEE", None, None),
        ("AAA", "", None),
        ("ONE", None, "1"),
    ] * 2
    contracts = [
        "1",
        "1",
        "1",
        "2",
        "2",
        "03",
        "4",
        "0",
        "-1",
        "",
        "1.5",
        " 1",
        "1\n",
        "9" * 25,
    ]
    symbol_specs += [("OIL", "NIGHT", contract) for contract in contracts * 2]
    continuous_futures = {"NIGHT:OIL2!": None, "NIGHT:OIL1!": "x", "DAY:NONE1!": None}
    symbol_specs += [
        (symbol, None, contract) for symbol, contract in continuous_futures.items()
    ] * 2
    return [
        (
            request_id,
            symbol,
            exchange,
            rng.choice([*INTERVAL_CODES, "1D", "1W", None, None, None, "1d", ""]),
            rng.choice([None, None, -1, 0, 1, 3, 4, 16, 17, 2**31 - 1]),
            contract,
            rng.choice([None, False, True]),
            START + timedelta(minutes=rng.choice([0, 1, 420, 810, 1500])),
        )
        for request_id, (symbol, exchange, contract) in enumerate(symbol_specs)
    ]


def _generate_captures(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    epochs = [
        "1709251199.5",
        "1709251200",
        "1710037800",
        "-86400.25",
        "1e10",
        "1.0000001e10",
    ]
    epochs += ["1709251200.000001", "null", '"5"', "NaN", ""]
    values = ["1", "2.5", "3", "4", "5e-1", "NaN", "-Infinity", " 6 "] * 4
    values += ["null", '"7"', "1d", ""]

    def build_block() -> str:
        sizes = [rng.choice([5, 5, 5, 5, 6, 4, 2]) for _ in range(rng.randint(0, 5))]
        bars = [[rng.choice(epochs), *rng.choices(values, k=size)] for size in sizes]
        return build_bar_message(*map(",".join, bars))

    def build_quote() -> str:
        fields = rng.sample(["lp", "lp_time", "ch", "chp", "volume"], 3)
        content = {
            name: rng.choice([1, 2.5, -3e30, 4, None, "5", True, [1]])
            for name in fields
        }
        update = {
            "n": rng.choice([*PLAIN_SYMBOLS[:2], "é\n", 5, None]),
            "s": rng.choice(["ok", "ok", "ok", "error"]),
            "v": rng.choice([content, content, content, {}, [], None, "{}"]),
        }
        payload = json.dumps(
            {"m": "quote_update", "p": ["qs", rng.choice([update] * 5 + ["x"])]}
        )
        return encode_frames(
            payload, "~h~1", rng.choice([payload + "x", payload[:-1], payload])
        )

    factories = [
        build_block,
        build_block,
        build_quote,
        build_quote,
        lambda: build_block()[:-20],
        lambda: SERIES_COMPLETED_MESSAGE,
        lambda: "",
    ]
    factories += [
        lambda: build_block() + SERIES_COMPLETED_MESSAGE,
        lambda: "no header " + build_block() + build_block(),
    ]
    rows = []
    for request_id, *_, time in [*requests[5:], (999, START)]:
        seq_numbers = [seq for seq in range(rng.randint(1, 6)) if rng.random() < 0.9]
        for seq in sorted(seq_numbers, key=lambda seq: seq + rng.gauss(0, 0.7)):
            time += timedelta(
                seconds=rng.choice([0, 0.5, 0.5, 1, 1, 2, 5, 5.000001, -1])
            )
            rows.append(
                (request_id, rng.choice(SYMBOLS), seq, time, rng.choice(factories)())
            )
    return rows + rows[::7]


def _generate_searches() -> list[tuple]:
    def build_hit(symbol, exchange="DAY", **fields) -> dict:
        return {"symbol": symbol, "exchange": exchange, **fields}

    responses = [
        json.dumps(
            [
                build_hit("<em>AA</em>A", description="New"),
                build_hit("AAA", type="fund", more=[1]),
            ]
        ),
        json.dumps(
            [
                build_hit("BBB", description=5, type=None),
                build_hit("NEW", currency_code="é"),
            ]
        ),
        json.dumps(
            [
                build_hit(""),
                build_hit("X", None),
                build_hit(7),
                {},
                build_hit("CCC", description="Gamma 100% a_b"),
            ]
        ),
        json.dumps([build_hit("TORN")])[:-1],
        json.dumps([build_hit("TRAIL")]) + "]",
        json.dumps([build_hit("MIXED"), "text"]),
        json.dumps([build_hit("NULL"), None]),
        json.dumps(build_hit("OBJECT")),
        "[]",
        "<html>",
        "",
        None,
    ]
    queries = [
        "a",
        "AA",
        "aaa",
        "ALPHA works",
        "alpha works of the north",
        "",
        " ",
        "%",
        "_",
        ".*",
    ]
    queries += [
        "É",
        "e",
        "😀",
        "é😀 x",
        "aaa alpha",
        "needle at the very end",
        "missing",
        "aaa",
        "ks",
    ]
    return [
        (
            i,
            query,
            [None, "", "DAY", "day"][i % 4],
            START,
            responses[i % len(responses)],
        )
        for i, query in enumerate(queries * 2)
    ]


def _generate_instruments() -> list[dict]:
    descriptions = {
        "DAY:AAA": "Alpha Works of the North",
        "DAY:BBB": "  BETA aaa ",
        "DAY:CCC": "Gamma 100% a_b",
        "NIGHT:DDD": "CAFÉ😀 X .*",
        "NSE:EEE": "long " * 900 + "needle at the very end",
        "FREE:FFF": None,
    }
    rows = [
        {
            "symbol": symbol,
            "exchange": [symbol.split(":")[0], None, ""][max(i - 3, 0)],
            "short_name": None if i == 2 else symbol.split(":")[1],
            "original_name": symbol if i % 2 else None,
            "description": description,
            "type": "stock" if i % 3 else None,
            "pricescale": 100,
            "is_tradable": [True, True, True, None, False, True][i],
        }
        for i, (symbol, description) in enumerate(descriptions.items())
    ]
    aliases = {f"A:{step}": f"A:{step + 1}" for step in range(11)}
    aliases |= {
        "A:11": "DAY:AAA",
        "L:1": "L:2",
        "L:2": "L:3",
        "L:3": "L:1",
        "L:in": "L:1",
    }
    aliases |= {"M:1": "M:2", "M:2": "M:1", "D:1": "D:2", "D:2": "nowhere"}
    return rows + [
        {"symbol": symbol, "original_name": target, "is_tradable": True}
        for symbol, target in aliases.items()
    ]
