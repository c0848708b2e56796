"""Small test extracts. All IDs, locations, comments and data quality issues are synthetic."""

import json
import os
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plans.bronze.drop_folder import EXPECTED_COLUMNS
from starmart.plans.extracts import EXTRACTS

Rows = Sequence[Mapping[str, object]]

TABLES = (*EXTRACTS, "raw_csv_lines", "raw_crew_polls")

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_IDS = ["", " ", "X", "x", "x ", "\uff5e", "\U0001f600"]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "+3",
    "-2",
    "0",
    "4.75",
    "12,50",
    "$3",
    "n/a",
    "",
    "99999999999",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2023-11-05T01:30:00.123456789",
    " 2024-07-01\t",
    "2024-06-30 23:59",
    "2024-02-29 10:00:00+05:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:30:00",
    "31/12/2023",
    "soon",
    "",
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (90.0, 12.0),
    (3.0, 179.9995),
    (3.0, -180.0),
    (-2354.5, 46.1),
]
CITIES = [
    "são josé",
    "SÃO JOSÉ",
    "sa\u0303o jose\u0301",
    "sao-jose",
    " sao  jose ",
    "d'oeste",
    "",
]
STATES = ["xa", "XA", "Xb", "xb ", "qc"]
COMMENTS = [
    None,
    "",
    " ok ",
    'a "big", bad\nbox',
    "one\r\ntwo",
    "c:\\tmp\\",
    "\U0001f600\t",
    '"',
]
PAYMENT_TYPES = [
    "credit_card",
    "boleto",
    "Boleto",
    "boleto ",
    "voucher",
    "debit_card",
    "",
]
TRANSLATIONS = [
    ("livros", "books"),
    ("jogos", "games"),
    ("jogos", "toys"),
    ("audio", "audio"),
    ("moda", None),
    (None, "nothing"),
]
CATEGORIES = ["livros", "jogos", "audio", "moda", "casa", "LIVROS", ""]


def get_dataset_dir(scale: str) -> str:
    """Return the test dataset directory for a scale factor such as 'sf0.001'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_extracts(folder: Path, **tables: Rows) -> str:
    """Write all extracts as Parquet. Omitted tables are empty, and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with the named extract's schema."""
    schema = pq.read_schema(
        f"{get_dataset_dir('sf0.001')}/{name}.parquet"
    ).remove_metadata()
    return pa.Table.from_pylist(
        [{"landed_at": datetime(2024, 1, 1), **r} for r in rows], schema
    )


def read_extracts(folder: str) -> dict[str, list[dict]]:
    """Read the rows of every extract in a directory, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def write_csv_extracts(data_dir: str, raw_dir: Path) -> str:
    """Export each of the nine extracts in `data_dir` as a CSV file with a header."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name in EXTRACTS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = [table.column_names, *(row.values() for row in table.to_pylist())]
        (raw_dir / f"{name}.csv").write_bytes(format_csv(rows).encode())
    return str(raw_dir)


def format_csv(rows: Sequence[Sequence[object]], newline: str = "\n") -> str:
    """Format rows as CSV, quoting fields only where needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return "".join(",".join(map(format_field, row)) + newline for row in rows)


def make_edge_case_extracts(seed: int = 1) -> dict[str, Rows]:
    """Generate extracts with key skew and frequent nulls, duplicates, ties and dirty strings."""
    rng = _RandomDataGenerator(seed)
    orders = [rng.order() for _ in range(300)]
    tables = {
        "raw_customers": [rng.customer() for _ in range(240)],
        "raw_geolocation": [rng.point() for _ in range(300)],
        "raw_orders": orders,
        "raw_order_items": [rng.item(rng.choice(orders)) for _ in range(700)],
        "raw_payments": [rng.payment(rng.choice(orders)) for _ in range(300)],
        "raw_reviews": [rng.review(rng.choice(orders)) for _ in range(240)],
        "raw_sellers": [rng.seller() for _ in range(60)],
        "raw_products": [rng.product() for _ in range(90)],
    }
    return {
        **{name: rng.damaged(rows) for name, rows in tables.items()},
        "raw_category_translation": [
            {
                "product_category_name": portuguese,
                "product_category_name_english": english,
            }
            for portuguese, english in TRANSLATIONS
        ],
        "raw_csv_lines": _make_csv_lines(),
        "raw_crew_polls": _make_crew_polls(),
    }


class _RandomDataGenerator(random.Random):
    def id(self, prefix: str, cardinality: int, hot_share: float = 1 / 3) -> str:
        if self.random() < hot_share:
            return f"{prefix}0"
        return self.usually(f"{prefix}{self.randrange(cardinality)}", EDGE_CASE_IDS)

    def usually(self, value: object, edge_cases: Sequence[object]) -> object:
        return value if self.random() < 0.88 else self.choice(edge_cases)

    def hour(self) -> datetime:
        return datetime(2023, 9, 1) + timedelta(
            days=self.randrange(485), hours=self.randrange(3)
        )

    def time_text(self, base_time: datetime, within_days: int = 0) -> str:
        offset = timedelta(hours=self.randint(-2 * within_days, 24 * within_days))
        return self.usually(str(base_time + offset), EDGE_CASE_TIMESTAMPS)

    def amount(self) -> str:
        """Generate an amount. Multiples of 0.25 keep floating-point sums exact in any order."""
        return self.usually(
            str(self.randrange(40, 200) / 4), [*EDGE_CASE_NUMBERS[:-1], "2500", "1e2"]
        )

    def count(self, max_value: int) -> str:
        return self.usually(str(self.randint(1, max_value)), EDGE_CASE_NUMBERS)

    def address(self, entity: str) -> dict:
        prefix = 1000 + (0 if self.random() < 1 / 3 else self.randrange(60))
        dirty_prefixes = [str(prefix), f" {prefix}", f"{prefix}.0", "n/a", ""]
        return {
            f"{entity}_zip_code_prefix": self.usually(f"{prefix:05d}", dirty_prefixes),
            f"{entity}_city": self.choice(CITIES),
            f"{entity}_state": self.choice(STATES),
        }

    def customer(self) -> dict:
        return {
            "customer_id": self.id("c", 90),
            "customer_unique_id": self.id(self.choice("uuuc"), 150, hot_share=0.1),
            "landed_at": datetime(2023, 1, 1) + timedelta(days=50 * self.randrange(14)),
            **self.address("customer"),
        }

    def seller(self) -> dict:
        return {"seller_id": self.id("s", 30), **self.address("seller")}

    def point(self) -> dict:
        coordinates = (round(self.gauss(-23, 0.4), 4), round(self.gauss(-46, 3), 4))
        latitude, longitude = self.usually(
            coordinates, [*EDGE_CASE_COORDINATES, (float("nan"), 1.0)]
        )
        address = self.address("geolocation")
        return {"geolocation_lat": latitude, "geolocation_lng": longitude, **address}

    def order(self) -> dict:
        purchased_at = self.hour()
        return {
            "order_id": self.id("o", 400, hot_share=0.05),
            "customer_id": self.id("c", 100),
            "order_status": self.usually(
                "delivered", ["canceled", "CANCELED", "canceled ", ""]
            ),
            "order_purchase_timestamp": self.time_text(purchased_at),
            "order_approved_at": self.time_text(purchased_at, 1),
            "order_delivered_carrier_date": self.time_text(purchased_at, 5),
            "order_delivered_customer_date": self.time_text(purchased_at, 25),
            "order_estimated_delivery_date": self.time_text(purchased_at, 20),
            "landed_at": purchased_at
            + timedelta(days=self.choice([0, 10, 30, 31, 200])),
        }

    def child_of(self, order: dict) -> dict:
        lag = timedelta(hours=self.choice([0, 1, 48, 49, -48, -49, 2_000, -2_000]))
        order_id = self.usually(order["order_id"], ["o0", "unknown", "lost"])
        return {"order_id": order_id, "landed_at": order["landed_at"] + lag}

    def item(self, order: dict) -> dict:
        return {
            **self.child_of(order),
            "item_sequence": self.randint(1, 4),
            "product_id": self.id("p", 70),
            "seller_id": self.id("s", 35),
            "shipping_limit_date": self.time_text(
                order["landed_at"] - timedelta(days=10), 9
            ),
            "price": self.amount(),
            "freight_value": self.amount(),
        }

    def payment(self, order: dict) -> dict:
        return {
            **self.child_of(order),
            "payment_sequence": self.randint(1, 2),
            "payment_type": self.choice(PAYMENT_TYPES),
            "payment_installments": self.count(26),
            "payment_value": self.amount(),
        }

    def review(self, order: dict) -> dict:
        return {
            **self.child_of(order),
            "review_id": self.id("r", 300),
            "review_score": self.count(5),
            "review_comment_title": self.choice(COMMENTS),
            "review_comment_message": self.choice(COMMENTS),
            "review_creation_date": self.time_text(order["landed_at"]),
            "review_answer_timestamp": self.time_text(order["landed_at"], 3),
        }

    def product(self) -> dict:
        attributes = ("weight_g", "length_cm", "height_cm", "width_cm", "photos_qty")
        return {
            "product_id": self.id("p", 60, hot_share=0.1),
            "product_category_name": self.choice(CATEGORIES),
            **{
                f"product_{attr}": self.usually(self.randint(1, 90), [0, 70_000])
                for attr in attributes
            },
        }

    def damaged(self, rows: Rows) -> Rows:
        """Return the rows in random order, with some values dropped and some rows duplicated."""
        dirty_rows = [
            {
                name: v
                for name, v in row.items()
                if name == "landed_at" or self.random() > 0.03
            }
            for row in rows
        ]
        dirty_rows += self.choices(dirty_rows, k=len(dirty_rows) // 10)
        return self.sample(dirty_rows, len(dirty_rows))


def _make_csv_lines() -> Rows:
    header = ",".join(EXPECTED_COLUMNS)
    records = [
        "01310,-23.5,-46.6,são josé,xa",
        '"1310.9", 1e1 ,,"a ""b"", c",""',
        "",
        ",,,,",
        "1,2,3,short",
        "1,2,3,long,xa,",
        '1,2,3,"open,xa',
        '1,2,3,st"ray,xa',
        '1,2,3,"closed"early,xa',
        "n/a,2,3,city,xa",
        '1,"2,5",3,city,xa',
    ]
    files = {
        "plain.csv": [header, *records],
        "windows.v2.csv": [f"{line}\r" for line in (f"\ufeff{header}", *records)],
        "reversed.csv": [",".join(reversed(EXPECTED_COLUMNS)), "xa,city,3,2,1"],
        "wider.csv": [f"z,{header},geolocation_lat,a,z", "z,1,2,3,city,xa,9,a,z"],
        "narrower.csv": [header.replace("geolocation_lat,", ""), "1,3,city,xa"],
        "blank.csv": ["", records[0]],
        "_hidden.csv": [header],
        "UPPER.CSV": [header, records[0]],
        "old/plain.csv": [header, records[0]],
    }
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    lines.append(("headless.csv", 2, records[0]))
    return [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]


def _make_crew_polls() -> Rows:
    person = {"name": 'Zo\u00eb "Z" 100%', "craft": "Kite", "rank": 1}
    valid = json.dumps({"number": 7, "people": [person, person, {"name": "Solo"}, {}]})
    payloads = [
        valid,
        valid[:-5],
        f"{valid} and more",
        f"[{valid}]",
        f'{valid},"x":1',
        f'{valid},"complete":true}} junk',
        f'null,"body":{valid}',
        f"{valid}] junk",
        valid.replace("number", "Number"),
        '{"number": 0, "people": []}',
        '{"number": "1", "people": [{"name": "A", "craft": "B"}]}',
        '{"number": 1.5, "people": [{"name": "A", "craft": "B"}]}',
        '{"number": 1, "people": ["A"]}',
        '{"number": 1, "people": [null]}',
        '{"number": 1, "people": {"name": "A", "craft": "B"}}',
        '{"number": 1, "people": null}',
        "{'number': 1, 'people': []}",
        "<html>",
        "",
        None,
    ]
    polls = [(200, payload) for payload in payloads] + [
        (399, valid),
        (400, valid),
        (None, valid),
    ]
    return [
        {
            "poll_id": n,
            "fetched_at": datetime(2024, 1, 1),
            "http_status": status,
            "payload": text,
        }
        for n, (status, text) in enumerate(polls)
    ]
