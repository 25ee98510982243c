"""A small synthetic bank dataset of edge cases. The corrupted text is synthetic too.

Keys are duplicated, null or unmatched, and each key column has a hot key covering about a third of
the rows. Timestamps tie, land exactly on job window boundaries, or fall in the daylight saving gap.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa

from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    SOURCES,
    TRANSACTIONS,
    USERS,
    Source,
)
from tests.support import make_arrow_table

TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "x"',
    "a|b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "null",
    "N/A",
    "é支🧾",
    "#1",
]
CODE_VALUES = [
    None,
    "",
    "0742",
    "742",
    "5411",
    " 5411",
    "5411.0",
    "MISC",
    "misc",
    "9" * 19,
    "7011",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "-0.50", "12.34", "100.00", "-100.00", "250.00", "9999999999.99"],
    ),
]
BASE_TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
]
TIMESTAMPS = [
    base + timedelta(hours=hours, microseconds=offset_us)
    for base in BASE_TIMESTAMPS
    for hours in (0, 1, 24, 30 * 24)
    for offset_us in (-1, 0, 0, 1)
] + [None] * 4
DAYS = [date(2025, 2, 1), date(2025, 3, 31), date(2025, 4, 1), date(2025, 6, 2)]
TRANSACTION_IDS = [*range(2**40, 2**40 + 120)]
CARD_IDS = [*range(1, 25)]
USER_IDS = [*range(1, 20)]

HEADERS = [
    ("transactions", "id,card_id,occurred_at,amount,merchant_id,mcc,memo"),
    ("transactions", " Memo , ID,Card_Id,amount,id"),
    ("transactions", "ref,card_id,,mcc"),
    ("transactions", ""),
    ("cards", "id,user_id,brand"),
    ("cards", "Brand,User_Id, Id "),
    ("cards", "card_no,holder"),
    ("users", "id,full_name,address,,"),
    ("users", "city,ID"),
    ("labels", "transaction_id,target"),
    ("labels", "Target, Transaction_ID"),
    ("labels", "id"),
    ("receipts", "id,total"),
]
KEY_CELLS = ["1", "1", "1", "2", "3", "01", '"2"', " 2", "", "x"]
CELLS = {
    "occurred_at": [
        "2025-03-09 02:30:00",
        "2025-01-31 23:59:59",
        "2025-02-30 10:00:00",
        "2025-1-1 10:00:00",
        "",
    ],
    "amount": ["12.34", "-0.5", "7", "1.234", "1e3", "", '"3.10"'],
    "mcc": ["0742", "742", "5411", "", "MISC"],
    "memo": ["plain", '"a,b"', '"say ""x"""', '""', " é🧾 ", "back\\", ""],
}
MALFORMED_LINES = [
    "",
    ",",
    ",,,",
    '1,"open',
    '1,st"ray',
    '"1"x,2',
    "1",
    "1,2,3,4,5,6,7,8,9",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build every input table the jobs read, keyed by table name."""
    rng = random.Random(seed)
    targets = ["0", "0", "1", "1", " 1", "", None]
    labels = _make_source_table(
        rng,
        LABELS,
        160,
        transaction_id=_make_skewed_keys(TRANSACTION_IDS),
        target=targets,
    )
    return {
        TRANSACTIONS.table: _make_source_table(
            rng,
            TRANSACTIONS,
            300,
            id=[*TRANSACTION_IDS[:-10], *TRANSACTION_IDS[:1] * 12, None, None, None],
            card_id=_make_skewed_keys([*CARD_IDS[:-3], 99]),
            merchant_id=_make_skewed_keys([*range(1, 9)]),
            channel=["online", "ONLINE", "chip", "", None],
            status=["approved"] * 5 + ["Approved", "declined", "", None],
        ),
        LABELS.table: pa.concat_tables([labels, labels.slice(0, 30)]),
        CARDS.table: _make_source_table(
            rng,
            CARDS,
            210,
            id=_make_skewed_keys(CARD_IDS),
            user_id=_make_skewed_keys([*USER_IDS[:-2], 99]),
            replaces_id=_make_skewed_keys([*CARD_IDS, 99]) + [None] * 6,
            status=["active", "active", "", None],
        ),
        USERS.table: _make_source_table(
            rng,
            USERS,
            60,
            id=_make_skewed_keys(USER_IDS),
            birth_year=[1900, 1985, None],
            credit_score=[300, 699, 700, None],
            address=[
                None,
                "",
                " ",
                "1 Élan Way",
                " 1 ÉLAN WAY ",
                "1 Elan Way",
                "shared",
                *"abcdefghij",
            ],
            email=[
                None,
                "",
                "x@post.example",
                "X@POST.EXAMPLE ",
                "shared",
                *"klmnopqrstuvw",
            ],
        ),
        CODES.table: _make_source_table(rng, CODES, 14, mcc=CODE_VALUES[:-1]),
        "label_files": _label_files(rng),
        "mcc_files": _make_code_files(),
        **_make_exports(rng),
        **_make_order_tables(rng),
    }


def make_null_tables() -> dict[str, pa.Table]:
    """Like :func:`make_edge_case_tables`, but every file-derived column of the five sources is null."""
    rows = [
        {"line_no": line_no, "delivered_on": day} for line_no, day in enumerate(DAYS)
    ]
    return make_edge_case_tables() | {
        source.table: make_arrow_table(source.schema, rows) for source in SOURCES
    }


def split_into_batches(
    sources: Iterable[Source], num_batches: int
) -> list[dict[str, pa.Table]]:
    """Split the tables of ``sources`` into batches that are not ordered by ``line_no`` or by time."""
    tables = {source.table: make_edge_case_tables()[source.table] for source in sources}
    return [
        {name: table[i::num_batches] for name, table in tables.items()}
        for i in range(num_batches)
    ]


def _make_skewed_keys(values: list) -> list:
    return [*values, *values[:1] * (len(values) // 2), None, None]


def _make_source_table(
    rng: random.Random, source: Source, num_rows: int, **overrides: list
) -> pa.Table:
    pools_by_type = {
        "string": TEXTS,
        "decimal(12,2)": AMOUNTS,
        "timestamp_ntz": TIMESTAMPS,
        "date": DAYS,
    }
    pools = (
        {name: pools_by_type.get(dtype) for name, dtype in source.columns.items()}
        | {"mcc": CODE_VALUES}
        | overrides
    )
    rows: list[dict] = []
    for line_no in rng.sample(range(1, 10 * num_rows), num_rows):
        is_duplicate = rows and rng.random() < 0.1
        values = (
            rng.choice(rows)
            if is_duplicate
            else {name: rng.choice(pool) for name, pool in pools.items() if pool}
        )
        rows.append({**values, "line_no": line_no})
    return make_arrow_table(source.schema, rows)


def _label_files(rng: random.Random) -> pa.Table:
    ids = [
        *TRANSACTION_IDS[:12],
        f"00{TRANSACTION_IDS[1]}",
        str(TRANSACTION_IDS[2]),
        "tx-1",
        "",
        -5,
        77,
    ]
    targets = [
        0,
        1,
        "0",
        "1",
        True,
        None,
        "",
        {"nested": 1},
        [1],
        '{"looks": "nested"}',
    ]

    def make_record() -> str:
        fields = {
            rng.choice(["transaction_id", "id", "ID"]): rng.choice(ids),
            "target": rng.choice(targets),
        }
        return json.dumps(fields)

    def make_map() -> str:
        return (
            "{"
            + ",\r\n ".join(
                f'"{rng.choice(ids)}": {json.dumps(rng.choice(targets))}'
                for _ in range(12)
            )
            + "}"
        )

    def make_array() -> str:
        return f"[{', '.join(make_record() for _ in range(10))}, 5, null]"

    documents = [
        make_map(),
        make_map(),
        f'{{"target": {make_map()}}}',
        f'{{"target": {make_map()}, "1": 1}}',
    ]
    documents += [make_array() for _ in range(5)]
    documents += [
        '[{"transaction_id": null, "id": 4, "target": 1}]',
        '{"target": 1}',
        '{"target": {}}',
        "[1, 2]",
    ]
    documents += [
        make_map()[:-9],
        make_array()[:-9],
        make_map() + "x",
        "",
        " { } ",
        "[]",
        "17",
        "export failed",
    ]
    lines = [
        *(make_record() for _ in range(30)),
        "",
        " \t\r",
        "[1]",
        "{}",
        '{"id": 1',
        make_record() + "\r",
        make_record() + "}",
    ]
    files = [(f"{i}.json", body) for i, body in enumerate(documents)]
    files += [
        ("a.jsonl", "\n".join(rng.sample(lines, len(lines)))),
        ("b.jsonl", ""),
        ("c.txt", make_map()),
    ]
    rows = ((3 * i, *file) for i, file in enumerate(files))
    return make_arrow_table("file_id bigint, file_name string, body string", rows)


def _make_code_files() -> pa.Table:
    bodies = [
        '{"0742": "Vets", "742": "Short", "5411": null}',
        "{}",
        '["5411"]',
        '{\n "5411": "Old", "": "None", "MISC": " Caf\\u00e9 \\"x\\" ", "5411": "Grocers", "742": [1], "7011": true}',
        '{"5411": "Cut o',
    ]
    return make_arrow_table("file_id bigint, body string", enumerate(bodies))


def _make_exports(rng: random.Random) -> dict[str, pa.Table]:
    lines = [(404, "1,without a file")]
    for file_id, (_, header) in enumerate(HEADERS):
        pools = [
            CELLS.get(name.strip().lower(), KEY_CELLS) for name in header.split(",")
        ]
        well_formed_lines = [
            ",".join(map(rng.choice, pools)) for _ in range(150 if file_id == 0 else 8)
        ]
        lines += [
            (file_id, line)
            for line in [*well_formed_lines, header, *rng.sample(MALFORMED_LINES, 5)]
        ]
    rng.shuffle(lines)
    files = [*HEADERS, ("users", "id,without_lines")]
    return {
        "csv_files": make_arrow_table(
            "file_id bigint, kind string, header string",
            ((n, *f) for n, f in enumerate(files)),
        ),
        "csv_lines": make_arrow_table(
            "line_no bigint, file_id bigint, line string",
            ((n, *x) for n, x in enumerate(lines)),
        ),
    }


def _make_order_tables(rng: random.Random) -> dict[str, pa.Table]:
    def sample_key() -> int | None:
        return rng.choice(_make_skewed_keys([*range(7)]))

    lineitem_schema = "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_extendedprice double"
    primary_keys = range(6)
    return {
        "lineitem": make_arrow_table(
            lineitem_schema,
            [
                (sample_key() or 0, sample_key(), sample_key(), 1, 2.5)
                for _ in range(60)
            ],
        ),
        "orders": make_arrow_table(
            "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
            [(n, sample_key(), rng.choice(TIMESTAMPS)) for n in primary_keys],
        ),
        "customer": make_arrow_table(
            "c_custkey bigint, c_name string, c_nationkey int",
            [(n, "c", sample_key()) for n in primary_keys],
        ),
        "supplier": make_arrow_table(
            "s_suppkey bigint, s_name string, s_nationkey int",
            [(n, "s", sample_key()) for n in primary_keys],
        ),
        "part": make_arrow_table(
            "p_partkey bigint, p_name string",
            [(n, rng.choice(TEXTS)) for n in primary_keys],
        ),
        "nation": make_arrow_table(
            "n_nationkey int, n_name string", [(n, f"nation {n}") for n in primary_keys]
        ),
    }
