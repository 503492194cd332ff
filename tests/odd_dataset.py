"""A small synthetic employee dataset generated from edge-case values."""

import json
import random

from tests.support import HEADER, at

IDS = [
    None,
    -1001,
    -1000,
    -1,
    0,
    1,
    2,
    3,
    5,
    *[7] * 6,
    999,
    1000,
    2**31 - 1,
    2**31,
    2**63 - 1,
]
LONG_TEXTS = ["𠀀" * 100, "x" * 101]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    " ann",
    "ANN ",
    "Bo",
    "Émile",
    "émile",
    "\uffee",
    *LONG_TEXTS,
]
PLACES = [None, "", "Oslo", "oslo ", "Oslo", "Rome", "a\nb"]
AGES = [None, 30, 30, 31, -(2**31), -(2**31) - 1]
SALARIES = [None, 0, -5, 100, 100, 200, 2**31 - 1, 2**63 - 1, 2**63 - 2, -(2**63)]

RAW_INTEGERS = [
    *["1", "2", "7", "7", "30", "100"] * 6,
    *["", " 7 ", "+7", "-7", "007", "7.9", "1e3", "1_000", "1__0", "_1"],
    *["0x1F", "-0X1f", "0x", "n/a"],
    *[
        "\ufeff7",
        "7\x1f",
        "7\x85",
        "7\u2028",
        "\xa02",
        '"7"',
        "3000000000",
        "0" * 30 + "5",
        "- 7",
    ],
    *[
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0x8000000000000000",
        "-0x8000000000000000",
    ],
]
RAW_TEXTS = [
    *["Ann", "Oslo"] * 8,
    *[
        "",
        " ",
        " Bo\u3000",
        "\ufeffBo",
        "Bo\x1c",
        '"Bo"',
        '"Bo, Jr"',
        '""',
        'B"o',
        "a\\b",
        "a;b|c",
    ],
    *["a\tb", "a\x0bb\x1e!", "\\u001F\x01", *LONG_TEXTS, "id", "name"],
]
OTHER_LINES = [
    *[HEADER, HEADER.upper(), " " + HEADER, "\ufeff" + HEADER, "name,id"],
    *["Name, ID ,x,id,age,city", "", " ", "\xa0", "\x1f", "a note", "id,", "ID;name"],
    *["1;Ann;30;Oslo;Sales;100", "Ann,7", ",,,,,"],
    *[
        "1\tAnn\t30\tOslo\tSales\t100",
        " Id |a|b|c|d|e",
        "2|Bo|x|||",
        '7,"Ann',
        "# 1,2,3,4,5,6",
    ],
]
PATHS = [
    *[
        "inbox/a/1/x.csv",
        "inbox/a/1/x.csv",
        "inbox/a/1/x.csv",
        "inbox/a/1/X.CSV",
        "x.csv",
    ],
    *[
        "inbox/é f/1/a+b%20[1].txt",
        "inbox/_a/.1/.csv",
        "inbox/a/1/old/x.csv",
        "inbox/a/../y:z.csv",
    ],
]
JSON_VALUES = [
    *["1", "-2", '"Ann"', '"Bo"'] * 4,
    *[
        "null",
        '"1"',
        "1.0",
        "1e3",
        str(2**63 - 1),
        str(2**63),
        "true",
        "[1]",
        '{"a":1,"a":2}',
    ],
    *['""', '"true"', '"s"', '"{\\"a\\": \\"\\\\\\"}"', '"\\u00e9\\ud840\\udc00\\n"'],
]
OTHER_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '[{"id":1}]',
    '{"id":1',
    '{"id":1} x',
    '{"id":1}]',
    "{}",
]


def _descriptor(*fields: str) -> str:
    keys = ("name", "type", "mode")
    return json.dumps(
        {"any key": [dict(zip(keys, f.split(), strict=True)) for f in fields]}
    )


DESCRIPTORS = [
    _descriptor("id INTEGER REQUIRED", "name STRING NULLABLE"),
    _descriptor("name STRING NULLABLE", "id STRING NULLABLE", "a.b INTEGER NULLABLE"),
    _descriptor(
        "id INTEGER NULLABLE", "Id STRING NULLABLE", "record_id INTEGER NULLABLE"
    ),
    _descriptor("never_sent STRING REQUIRED"),
    _descriptor("id INTEGER NULLABLE", "id STRING NULLABLE"),
    _descriptor("id FLOAT NULLABLE"),
    '{"fields": [',
]


def edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        """Return a timestamp biased toward ties and day, half-hour or cutoff boundaries."""
        days = choice([30, 44, 45, 45, 45, *range(46, 54)])
        minutes = choice([0, 0, 30, 60, 100])
        return at(days=days, minutes=minutes, microseconds=choice([-1, 0, 0, 1]))

    def random_line():
        if rng.random() < 0.25:
            return choice(OTHER_LINES)
        value_pools = [RAW_INTEGERS if i in (0, 2, 5) else RAW_TEXTS for i in range(7)]
        return ",".join(
            choice(pool) for pool in value_pools[: choice([5, 6, 6, 6, 6, 6, 6, 7])]
        )

    def assign_line_numbers(files):
        return [
            (file_id, line_no, text)
            for file_id, texts in files.items()
            for line_no, text in zip(
                sorted(rng.sample(range(-9, 300_000), len(texts))), texts
            )
        ]

    def random_employee(id):
        return (
            id,
            choice(NAMES),
            choice(AGES),
            choice(PLACES),
            choice(PLACES),
            choice(SALARIES),
        )

    def random_payload():
        if rng.random() < 0.15:
            return choice(OTHER_PAYLOADS)
        keys = rng.choices(
            ["id", "id", "name", "Id", "a.b", "record_id"], k=choice([1, 2, 3])
        )
        return (
            " {" + ", ".join(f'"{key}":{choice(JSON_VALUES)}' for key in keys) + "}\n"
        )

    files = {
        file_id: [random_line() for _ in range(choice([1, 3, 20, 40]))]
        for file_id in range(24)
    }
    files[0] = [random_line() for _ in range(250)] + ["1,Ann,30,Oslo,,100"] * 2
    files |= {
        24: files[0],
        25: files[0][::-1],
        26: ["", " "],
        27: ["\ufeff" + HEADER, HEADER],
    }
    warehouse = [
        (
            *random_employee(choice(IDS)),
            rng.randrange(60),
            random_timestamp(),
            choice([None, random_timestamp(), random_timestamp()]),
        )
        for _ in range(300)
    ]
    warehouse += [
        (*row[:6], 60 + n, random_timestamp(), random_timestamp())
        for n, row in enumerate(warehouse[:150])
    ]
    warehouse += warehouse[:30]
    warehouse += [
        (*row[:6], 900 + row[6], *row[7:]) for row in warehouse[:-15] if row[6] < 9
    ]
    keyed = {row[0]: row[:6] for row in warehouse if row[0] is not None}
    keyed |= {id: random_employee(id) for id in (2, 10, 11, 5000)}
    in_range_rows = [
        r for r in keyed.values() if all(abs(r[i] or 0) < 2**31 for i in (2, 5))
    ]
    relational = {row[0]: row for row in in_range_rows} | {
        1: (1, "Ann", 30, "Oslo", "", 100)
    }
    return {
        "roster_lines": rng.sample(lines := assign_line_numbers(files), len(lines)),
        "roster_files": [
            (n, choice(PATHS), choice([None, "a", "a", "A"]), random_timestamp())
            for n in range(2, 32)
        ],
        "export_lines": assign_line_numbers(
            {1: [HEADER, "1_0, Ann ,+3,,x\x85,-0", "note"] * 2}
        ),
        "note_files": [
            (
                n,
                "n.txt",
                random_timestamp(),
                "".join(rng.choices("\ufeff\r\n\na \x85\u2028", k=n % 7)),
            )
            for n in range(120)
        ],
        "schema_files": list(enumerate(DESCRIPTORS)),
        "json_records": [
            (n, choice([None, 0, 0, 1, 1, 2, *range(2, 8)]), random_payload())
            for n in range(400)
        ],
        "warehouse_employees": warehouse,
        "warehouse_copy": [r for r in warehouse if r[7] < at(days=50)]
        + warehouse[:2]
        + [(*random_employee(1), 1, at(days=2), None)],
        "keyed_store": [(*row, choice([None, "B1"])) for row in keyed.values()],
        "relational_store": [
            *relational.values(),
            (2**40, "y" * 300, None, None, "", None),
        ],
        "line_reviews": [
            (n, *choice(lines)[:2], choice([None, True, False])) for n in range(300)
        ],
    }
