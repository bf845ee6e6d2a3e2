"""Edge-case rows appended to the sample tables.

All names, email addresses and corrupt values are synthetic test data.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, at, make_record_table, make_transaction

_LINES = [
    None,
    "",
    " ",
    "...",
    ".a.",
    "\na",
    "a\n",
    "Café x",
    "don't",
    "a_b 1",
    "🌱a🌱",
    "Z" * 5000,
]

_COLOUR_LINES = [
    *(
        None,
        "",
        ",",
        ",,",
        "ada",
        "ada,",
        "ada,,",
        "ada,,red",
        "ada, red",
        "ada,red\r",
        "red,ada",
    ),
    *(
        ",red",
        "ADA,Red",
        "ada,red",
        "ada,blue,extra",
        "ada,yellow",
        "ÅDA,GREEN",
        " ada,green",
    ),
]

_TRANSACTIONS = [
    *(
        ("ODD", make_transaction(amount))
        for amount in (2**31 - 1, 2**31 - 1, -12.9, '"12.9"', "true")
    ),
    *(
        ("odd", make_transaction(amount))
        for amount in (100, -150, -100, 0, -1, 151, '"12 cr"', "[3]")
    ),
    ("", make_transaction("null", "1969-12-31T23:59:59.999999999Z")),
    ("ADA", make_transaction(-1, "0987-02-28T00:00:00.5Z")),
    ("Ada", make_transaction(1000, "9999-12-31T23:59:59Z")),
    ("ODD", make_transaction(1, "2023-02-29T00:00:00Z")),
    ("ODD", make_transaction(1, "2024-03-04T24:00:00Z")),
    ("ODD", make_transaction(1) + " trailing"),
    ("ODD", '{"fee":{"amount":1,"time":"2024-03-04T10:00:00Z"}}'),
    ("ODD", '{ "time" : "2024-03-04T10:00:00Z", "name" : 7, "amount" : 5 }'),
    (None, None),
]

_PUBLISHED = [
    ("odd", '{"count":8,"balance":0,"time":"2024-03-04T10:00:00.001Z"}'),
    ("odd", '{"count":8.0,"balance":0,"time":"2024-03-04T10:00:00Z"}'),
    ("", '{"count":1,"balance":0,"time":"1970-01-01T00:00:00Z"}'),
    ("ADA", None),
    (None, None),
]

_PROFILES = [
    (101, "ada", "First=A,First=B,Email=Shared@One.example,Handle=", at(hours=2)),
    (103, "ada", "First=A,First=B,Email=Shared@One.example,Handle=", at(hours=2)),
    (105, "ada", None, at(hours=3)),
    (106, "ada", None, at(hours=3)),
    (109, "ada", "", at(hours=5)),
    (111, "bo", "Email=shared@one.EXAMPLE,Handle=link,=,x,a=b=c", at(days=55)),
    (
        112,
        "cy",
        "Handle=LINK,Email=a@b@Two.example, Email=padded@x.example",
        at(hours=1),
    ),
    (113, "dee", "Email=link", at(days=55)),
    (114, "dee", "Email=ends@", at(hours=1)),
    (115, "ghost", None, at(days=55)),
    (116, "", "null", at(hours=1)),
    (117, None, "First=Nobody", at(hours=1)),
    (101, "ada", "First=A,First=B,Email=Shared@One.example,Handle=", at(hours=2)),
]

_PURCHASES = [
    (99, "ada", "too early to repair", at(hours=1, microseconds=-1)),
    (100, "ada", "just in time", at(hours=1)),
    (101, "ada", "same seq as the profile", at(hours=1.5)),
    (104, "ada", "", at(hours=2, microseconds=1)),
    (105, "ada", "same seq as the delete", at(hours=3)),
    (108, "ada", "while deleted", at(hours=4.5)),
    (110, "ada", 'with "quotes", [brackets]', at(hours=2)),
    (118, "ghost", "never had a profile", at(hours=1)),
    (119, "", "empty key", at(hours=1)),
    (120, None, "no key", at(hours=1)),
    (121, "ada", None, at(hours=1)),
    *[(122, "bo", "re-sent very often", at(hours=1))] * 150,
]

_WIRE_RECORDS = [
    (0, "", 0, at(days=-2), b"k", b"empty topic name"),
    (7, "a/b=c 1%", 3, at(days=400), None, None),
    (2**40, "a/b=c 1%", 3, at(days=1), b"", b""),
    (1, "007", 0, at(days=1), b"k", b"v"),
    (1, "meter-readings", 9, at(), b"low", b"\x80" + bytes(7)),
    (2, "meter-readings", 9, at(), b"minus", b"\xff" * 8),
    (3, "meter-readings", 9, at(), b"\xed\xa0\x80", bytes(8)),
    (4, "meter-readings", 9, at(), b"low", None),
    (5, "meter-readings", 9, at(), b"", bytes(9)),
    (1, "ledger-moves", 9, at(), b"k", b' {"a": [1, {}]} '),
    (2, "ledger-moves", 9, at(), b"k", b'{"a":1}{"a":2}'),
    (3, "ledger-moves", 9, at(), b"k", b'{"a":"\xc3"}'),
]

_TELLER_ENTRIES = [
    (1, None, -5, at(microseconds=999)),
    (2, 'Q"\\\t/é🌱', 2**31 - 1, at(days=-20000, microseconds=1500)),
    (1, None, -5, at(microseconds=999)),
]

_DOCUMENTS = [(-1 - index, text, None, None, None) for index, text in enumerate(_LINES)]


def add_odd_rows(source_dir: Path, target_dir: Path) -> None:
    """Copy the job input tables from `source_dir` to `target_dir`, appending edge-case rows."""
    log_rows = {
        "text_lines": [
            (seq, None, line, at(days=-seq)) for seq, line in enumerate(_LINES)
        ],
        "colour_lines": [
            (seq, None, line, at(days=-seq)) for seq, line in enumerate(_COLOUR_LINES)
        ],
        "transaction_log": [
            (seq, *record) for seq, record in enumerate(_TRANSACTIONS, -3)
        ],
        "published_balance_log": [
            (seq, *record) for seq, record in enumerate(_PUBLISHED)
        ],
        "profile_log": _PROFILES,
        "purchase_log": _PURCHASES,
    }
    table_rows = {
        "wire_records": _WIRE_RECORDS,
        "topic_settings": [("007", None, "Compact")],
        "teller_entries": _TELLER_ENTRIES,
        "documents": _DOCUMENTS,
        "orders": [],
    }
    for name, rows in {**log_rows, **table_rows}.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = (
            make_record_table(rows)
            if name in log_rows
            else make_arrow_table(rows, table.schema)
        )
        combined = pa.concat_tables([table, edge_cases.cast(table.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")
