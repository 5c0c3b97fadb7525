"""Small copies of the loyalty tables, seeded with edge-case values for each column type.

All values here, including the malformed JSON and the email addresses, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sqlferry.loyalty import tables
from sqlferry.loyalty.transfers import SALES_TABLES

LOYALTY_TABLES = (
    tables.LEDGER,
    tables.REPLICA,
    tables.CHANGES,
    tables.ACCOUNTS,
    tables.MERCHANTS,
    tables.MESSAGES,
    tables.REDEMPTIONS,
    tables.BATCHES,
)

NAN, INFINITY = float("nan"), float("inf")
DOUBLES = [
    NAN,
    INFINITY,
    -INFINITY,
    -0.0,
    0.0,
    2.0**63,
    -(2.0**63),
    5e-324,
    1.7976931348623157e308,
    -0.9,
    None,
]
TEXTS = [
    "",
    " ",
    "None",
    "null",
    "O'Brien\\",
    '"',
    "a\r\nb",
    "\0",
    "🧾",
    "\uffff",
    "é",
    "e\u0301",
    " limit ",
    None,
]
NEW_YORK_DST_GAP = datetime(2024, 3, 10, 2, 30, 0, 1)

NUMBER_TEXTS = [
    "",
    " ",
    "None",
    "+",
    "-0",
    "+007",
    " 12 ",
    "\t12",
    "12\n",
    "1 2",
    "١٢",
    "1_000",
    "0x10",
    "1d",
    "1f",
    "NaN",
    "Infinity",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 40 + "5",
    "5.",
    ".5",
    ".",
    "1e",
    "2E+2",
    "1e400",
    "1e-400",
    "0e999999999",
    "1e-999999999",
    "0.0000000005",
    "-0.0000000005",
    "0.00000000049999",
    "9" * 29,
    "9" * 29 + ".9999999995",
    "1e29",
    "0.0000005",
    "0.0000015",
    "-0.0000025",
    "25e-7",
    "0.0000005" + "0" * 30 + "1",
    "0.0000014" + "9" * 30,
    "0.9999995",
    "253402300799.9999994",
    "253402300799.9999995",
    "-62135596800",
    "-62135596800.0000005",
    "-62135596800.0000006",
    "1710037800.25",
    "0." + "0" * 45 + "1e50",
    None,
]
DATE_TEXTS = [
    "",
    "2024",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-1-1",
    "2024-03-10 02:30:00",
    "2024-01-01T24:00:00",
    "2024-01-01T23:59:60",
    "2024-01-01T10:00",
    "0001-01-01T00:00:00.000001",
    "2024-01-01T10:00:00.1234567",
    "2024-01-01T10:00:00.",
    "2024-01-01T10:00:00Z",
    None,
]
PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    " {}\r\n\t",
    "[]",
    "null",
    "true",
    "-0",
    '""',
    "1,2",
    "{}]",
    "{}}",
    "{} x",
    "{}{}",
    "{},",
    "\f{}",
    "\ufeff{}",
    "{'a':1}",
    '{"a":1,}',
    '{"a":NaN}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":.5}',
    '{"a":1/**/}',
    '{"a":"\t"}',
    '{"points":1,"points":"x"}',
    '{"points":[1],"points":2,"note":"a","note":null}',
    '{"Points":3,"POINTS":true}',
    '{"points":1.0,"user_id":1e2,"event_time":7}',
    '{"points":9223372036854775808,"user_id":-9223372036854775808}',
    '{"event_time":1e400}',
    '{"event_time":0.1234567890123456789012345678901234567890123}',
    '{"event_time":"1"}',
    '{"amount":"-0.5"}',
    '{"amount":"1.23456"}',
    '{"amount":"123456789012345"}',
    '{"amount":"1\\n"}',
    '{"amount":1.5}',
    '{"settled":"true","note":5,"entry_type":{"a":1}}',
    '{"note":"\\u0000\\ud83e\\uddfe\\"\\\\\\/"}',
    '{"tags":["a",null,""]}',
    '{"tags":["a",1]}',
    '{"tags":[["a"]]}',
    '{"tags":"a"}',
    '{"tags":null}',
    '{"device":{"kind":"a","kind":"b"}}',
    '{"device":{"kind":"a"},"device":{}}',
    '{"device":{"Kind":"a"}}',
    '{"":0,"a/b":{"~":[[],{}],"":{"":1}},"a.b`c":1.5,"~2":[null],"status":"x","decoded":{},"é":false}',
    '{"shape":{"inner":{"n":1}},"list":[{"n":1},{"n":2.5,"m":null}]}',
    '"{\\"points\\":1}"',
    '{"deep":' + '[{"k":' * 12 + '"bottom"' + "}]" * 12 + "}",
]
CURSORS = [
    [],
    [None],
    [{"name": None, "type_code": 1}],
    [{"name": "user_id", "type_code": None}] * 2,
    [
        {"name": name, "type_code": 5}
        for name in ("User_ID", "user_id", "", "a.b`c", "status")
    ],
    [
        {"name": "tier", "type_code": 1},
        None,
        {"name": "user_id", "type_code": 2},
        {"name": "tier", "type_code": None},
    ],
]

_ENTRY_VALUES = {
    "user_id": [7, 7, 7, -1, 2**63 - 1, None],
    "points": [1, 2**31 - 1, -(2**31), 32767, 32768, -32768, -32769, None],
    "amount": [
        Decimal(text)
        for text in (
            "99999999999999.9999",
            "-99999999.99",
            "99999999.995",
            "100000000",
            "0",
        )
    ],
    "rate": DOUBLES,
    "entry_type": TEXTS,
    "receipt_no": TEXTS,
    "note": [*TEXTS, "🧾" * 255, "x" * 255 + " "],
    "signature": [b"", b"\0", b"\xff" * 96, None],
    "expires_on": [date(1, 1, 1), date(1582, 10, 4), date(9999, 12, 31)],
    "updated_at": [NEW_YORK_DST_GAP, datetime(1969, 12, 31, 23, 59, 59, 999999), None],
}
_VALUES = {
    tables.LEDGER: {
        **_ENTRY_VALUES,
        "created_at": [NEW_YORK_DST_GAP, datetime(2024, 6, 1)],
    },
    tables.REPLICA: _ENTRY_VALUES,
    tables.CHANGES: {
        **_ENTRY_VALUES,
        "entry_id": [5001, -3],
        "change_type": ["delete", "DELETE", "delete ", ""],
        "changed_at": [NEW_YORK_DST_GAP],
    },
    tables.ACCOUNTS: {
        "email": [
            "",
            " ",
            "a@mail.example",
            "A@MAIL.example  ",
            " a@mail.example",
            "Ä",
            "ä",
            "ä\t",
            None,
        ],
        "tier": ["platinum", *TEXTS],
        "referred_by": [*range(1000, 1040), -1],
        "credit_limit": DOUBLES,
        "profile": [
            None,
            {},
            *(
                {"full_name": "", "balance": Decimal(0), "score": score}
                for score in DOUBLES
            ),
        ],
        "tags": [None, [], [None], TEXTS],
    },
    tables.MERCHANTS: {
        "sector": TEXTS,
        "home_shard": ["SHARD_A", "", "unrouted", "../a b", None],
    },
    tables.MESSAGES: {"topic": ["", "Till"]},
    tables.REDEMPTIONS: {
        **dict.fromkeys(["redemption_id", "user_id", "points"], NUMBER_TEXTS),
        "voucher": [*TEXTS, "🧾" * 8, "x" * 8 + " "],
        "approved": ["TRUE", " 1", "1", None],
        "outlet": [None, [], ["1"], [None, None], ["x", "1", "extra"], [" +1 ", ""]],
    },
    tables.BATCHES: {
        "shard": ["SHARD_A", "shard_a"],
        "fetched_at": [datetime(2025, 1, 5)],
        "cursor_columns": CURSORS,
        "records": [
            [],
            [None, []],
            [[None] * 6, ["7"] * 6, ["7", "7", "7", None, "7"], ["7"]],
        ],
    },
}

# Columns populated with every listed edge-case value rather than a random sample.
_EXHAUSTIVE_VALUES = {
    tables.MESSAGES: {"payload": PAYLOADS},
    tables.REDEMPTIONS: {
        **dict.fromkeys(["rate", "amount", "redeemed_epoch"], NUMBER_TEXTS),
        **dict.fromkeys(["valid_until", "shop_datetime"], DATE_TEXTS),
    },
    tables.BATCHES: {"cursor_columns": CURSORS},
    tables.LEDGER: {"entry_id": [-(2**62), -1001, -1000, -1, 0, 2**53 + 1, 2**63 - 1]},
}

# Rows that share these key columns must remain exact duplicates.
_KEY_COLUMNS = {tables.REPLICA: ("entry_id", "loaded_at")}


def write_edge_case_tables(source_folder: str, folder: Path) -> str:
    """Copy the tables in ``source_folder`` to ``folder``, injecting edge-case values into about 40% of rows."""
    rng = random.Random(1)
    for name in (*LOYALTY_TABLES, *SALES_TABLES):
        table = pq.read_table(f"{source_folder}/{name}.parquet")
        key_columns, rows_by_key = _KEY_COLUMNS.get(name, table.column_names[:1]), {}
        rows = [
            rows_by_key.setdefault(tuple(row[key] for key in key_columns), row)
            for row in table.to_pylist()
        ]
        for row in rows_by_key.values():
            if rng.random() < 0.4:
                choices = _VALUES.get(name, {}).items()
                row.update(
                    {
                        column: rng.choice(values)
                        for column, values in choices
                        if rng.random() < 0.6
                    }
                )
        for column, values in _EXHAUSTIVE_VALUES.get(name, {}).items():
            for row, value in zip(
                rng.sample(list(rows_by_key.values()), len(values)), values
            ):
                row[column] = value
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(source_folder: str, folder: Path) -> str:
    """Write empty tables to ``folder`` with the same schemas as those in ``source_folder``."""
    for name in (*LOYALTY_TABLES, *SALES_TABLES):
        pq.write_table(
            pq.read_schema(f"{source_folder}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)
