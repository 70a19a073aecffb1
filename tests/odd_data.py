"""Small synthetic order datasets covering the edge cases that their constraints allow.

Includes few keys with many rows each, nulls in every nullable column, ties in every timestamp
column, dates on the boundaries of the query ranges, and deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

VALID_DATES = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-14",
        "2024-01-15",
        "2024-01-15",
        "2024-01-16",
    ),
    *(
        "2024-01-17",
        "2024-02-13",
        "2024-02-14",
        "2024-04-13",
        "2024-04-14",
        "2024-04-21",
    ),
]
INVALID_DATES = [
    "2024-02-30",
    "2024-1-15",
    "2024-01-15 ",
    "2024-01-15\n",
    "15/01/2024",
    "２０２４-01-15",
]
CUSTOMERS = ["K1", "K1", "k1", "K1 ", "", "Ｋ", "𝒦", None]
PRODUCTS = [
    "kettle",
    "kettle",
    "kettle ",
    "crème",
    "crème",
    '14" pan, red\\',
    "",
    None,
]
STATUSES = ["PENDING", "PENDING", "SHIPPED", "shipped", " SHIPPED", "", None]
PRICES = [0.07, 0.7, 0.71, 7.0, 7.0, 7.0, 70.0, 70.01, 0.0, -3.5, 1234567890.12, None]
QUANTITIES = [1, 1, 1, 3, 0, -2, 999, None]
TIMESTAMPS = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (2024, 1, 16, 2),
        (2024, 2, 1),
        (2024, 3, 1),
        (2024, 3, 18),
        (2024, 5, 1),
    ]
]
TIME_OFFSETS = [
    timedelta(microseconds=micros)
    for micros in (-1, 0, 1, 60e6, 120e6 + 1, 3600e6, -7200e6)
]

# Templates that either corrupt a JSON line or only change its formatting.
LINE_EDITS = [
    *("{}", "{} x", "{}{}", "[{}]", " \t{}\n", "{},", "{}}}", '{},"a":1'),
    *("", "null", "7", "{{'order_no': 1}}", '{{"order_no": 1', "{{}}"),
]

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
COLUMN_TYPES = {
    **dict.fromkeys(
        ["order_id", "customer_id", "product", "status", "order_date"], TEXT
    ),
    **dict.fromkeys(["export_date", "raw_line", "load_date", "trigger_kind"], TEXT),
    **dict.fromkeys(["outcome", "error_text"], TEXT),
    **dict.fromkeys(["change_seq", "qty", "run_id", "retry_of", "shop_id"], LONG),
    **dict.fromkeys(["export_id", "line_no", "declared_lines"], LONG),
    **dict.fromkeys(["unit_price", "amount"], DOUBLE),
    **dict.fromkeys(["changed_at", "received_at", "updated_at", "_loaded_at"], TIME),
    **dict.fromkeys(["written_at", "started_at", "ended_at"], TIME),
    "resend_no": pa.int32(),
    "is_deleted": pa.bool_(),
    "details": pa.struct({"channel": TEXT, "tags": pa.list_(TEXT), "note": TEXT}),
}


def write_edge_case_datasets(output_dir: Path, seed: int) -> None:
    generator = _RowGenerator(seed)
    lines = generator.export_lines()
    datasets = {
        "order_feed": generator.repeat_some(
            [generator.feed_row(seq * 2**40) for seq in range(-50, 250)]
        ),
        "order_book": [generator.book_row(key) for key in generator.some_keys()],
        "order_extract": [generator.ledger_row(key) for key in generator.some_keys()],
        "loaded_orders": generator.repeat_some(
            [generator.loaded_row() for _ in range(150)]
        ),
        "resent_orders": generator.repeat_some(
            [generator.resent_row() for _ in range(40)]
        ),
        "order_changes": generator.repeat_some(
            [generator.change_row(seq) for seq in range(80)]
        ),
        "export_lines": generator.repeat_some(lines),
        "export_manifests": generator.manifests(lines),
        "load_runs": [generator.run_row(run_id) for run_id in range(120)],
    }
    for name, rows in datasets.items():
        schema = pa.schema({column: COLUMN_TYPES[column] for column in rows[0]})
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        order_ids = [
            f"ORD-{date}-00{n}" for date in sorted(set(VALID_DATES)) for n in range(6)
        ]
        self.keys = [
            *order_ids,
            order_ids[0].lower(),
            f"{order_ids[0]} ",
            "ORD-2024-02-30-1",
            "",
            "o'k",
        ]

    def repeat_some(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def some_keys(self) -> list[str]:
        return self.random.sample(self.keys, len(self.keys) * 2 // 3)

    def any_key(self) -> str | None:
        return self.pick([None, self.keys[0], *self.random.sample(self.keys, 8)])

    def instant(self) -> datetime:
        return self.pick(TIMESTAMPS) + self.pick(TIME_OFFSETS)

    def purchase(self) -> dict:
        if self.random.random() < 0.3:
            return {
                "customer_id": "K1",
                "product": "kettle",
                "qty": 1,
                "unit_price": 7.0,
            }
        return {
            "customer_id": self.pick(CUSTOMERS),
            "product": self.pick(PRODUCTS),
            "qty": self.pick(QUANTITIES),
            "unit_price": self.pick(PRICES),
        }

    def feed_row(self, seq: int) -> dict:
        details = {
            "channel": self.pick(["web", "phone", None]),
            "tags": self.pick([None, [], [None], ["b", "a", "b"], ["a", None]]),
            "note": self.pick([None, "", "two\nlines", "x" * 20_000]),
        }
        return {
            "change_seq": seq,
            "order_id": self.any_key(),
            **self.purchase(),
            "status": self.pick(STATUSES),
            "order_date": self.pick([*VALID_DATES * 2, *INVALID_DATES, "", None]),
            "changed_at": self.pick([None, *[self.instant()] * 8]),
            "received_at": self.instant(),
            "details": self.pick([None, details, details, details]),
        }

    def book_row(self, key: str) -> dict:
        return {
            "order_id": key,
            **self.purchase(),
            "status": self.pick(STATUSES),
            "order_date": self.pick(
                [*VALID_DATES * 2, *INVALID_DATES, "it's 100%", "a=b:c"]
            ),
            "updated_at": self.instant(),
        }

    def ledger_row(self, key: str | None) -> dict:
        return {
            "order_id": key,
            "customer_id": self.pick(CUSTOMERS),
            "amount": self.pick(PRICES),
            "order_date": self.pick([*VALID_DATES, None]),
        }

    def loaded_row(self) -> dict:
        run_id = self.pick([None, 999, *range(10)])
        audit_fields = {"_loaded_at": self.pick(TIMESTAMPS), "run_id": run_id}
        return self.ledger_row(self.any_key()) | audit_fields

    def resent_row(self) -> dict:
        return {**self.ledger_row(self.any_key()), "resend_no": self.pick([1, 2, 2, 2])}

    def change_row(self, seq: int) -> dict:
        return {
            "change_seq": seq,
            **self.ledger_row(self.any_key()),
            "is_deleted": self.random.random() < 0.3,
            "changed_at": self.instant(),
        }

    def raw_line(self) -> str | None:
        order_no = self.pick([0, 7, 7, 42, 1000, 123456, 2**63 - 1])
        fields = {
            "order_no": order_no,
            **self.purchase(),
            "status": self.pick(STATUSES),
        }
        if self.random.random() < 0.4:
            name = self.pick([*fields, "coupon", "Qty", "extra", ""])
            fields[name] = self.pick(
                [None, -1, 2, 2.0, 2**63, "2", True, [1], {"unit_price": 1}]
            )
        if self.random.random() < 0.1:
            del fields[self.pick(list(fields))]
        shuffled = dict(self.random.sample(list(fields.items()), len(fields)))
        text = json.dumps(shuffled, ensure_ascii=self.pick([True, False]))
        edited = self.pick(LINE_EDITS).format(text, text)
        return self.pick([None, *[edited] * 5, *[text] * 20])

    def export_lines(self) -> list[dict]:
        rows = []
        for export_id, n_lines in enumerate([1, 2, 5, 5, 9, 63, 64, 65, 70, 3, 3, 3]):
            date = self.pick(
                ["2024-01-14", "2024-01-15", "2024-01-15", "2024-01-22", "2024/01/9"]
            )
            first_line_no = self.pick([0, 2, *[1] * 8])
            rows += [
                dict(
                    export_id=export_id,
                    line_no=n,
                    export_date=date,
                    raw_line=self.raw_line(),
                )
                for n in range(first_line_no, first_line_no + n_lines)
            ]
        return rows

    def manifests(self, lines: list[dict]) -> list[dict]:
        rows = []
        for export_id in range(1, 18):
            n_lines = sum(line["export_id"] == export_id for line in lines)
            rows.append(
                {
                    "export_id": export_id,
                    "shop_id": export_id % 3,
                    "export_date": self.pick(VALID_DATES),
                    "declared_lines": self.pick(
                        [*[n_lines] * 8, n_lines - 1, n_lines + 1, 2**62, None]
                    ),
                    "written_at": self.instant(),
                }
            )
        return rows

    def run_row(self, run_id: int) -> dict:
        return {
            "run_id": run_id,
            "shop_id": self.pick([1, 1, 1, 2, run_id]),
            "load_date": self.pick(
                [*VALID_DATES, *["2024-01-15"] * 6, *INVALID_DATES[:3], "", None]
            ),
            "trigger_kind": self.pick(["schedule", "auto_retry", "manual", "", None]),
            "retry_of": self.pick(
                [None, 999, run_id, run_id - 1, self.random.randrange(120)]
            ),
            "started_at": self.instant(),
            "ended_at": self.pick([None, *[self.instant()] * 8]),
            "outcome": self.pick(
                ["succeeded", "failed", "failed", "evicted", "Succeeded", None]
            ),
            "error_text": self.pick(
                [None, "", f"node {run_id} lost", "disk full\n  in x, line 3"]
            ),
        }
