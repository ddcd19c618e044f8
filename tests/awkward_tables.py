"""Small raw tables of edge-case rows. All values, including the corrupted ones, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from siftline.sources import tables

TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BIG_ID = 2**53 + 1
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "\tx",
    "🐌",
    "ｚ",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " 7 ",
    "+3",
    ".5",
    "5.",
    "-4",
    "0",
    "-0",
    "1.5e2",
    "2.0",
    "2.5",
    "90000",
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "1e999",
    "3f",
    "1,200",
    "8%",
    "１２",
    "7\n",
    "\t7",
    "0x10",
    *"-.",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2026",
    "2026-02-30",
    "2026-3-2",
    " 2026-03-02",
    "0000-01-01",
    "1582-10-10",
]
MALFORMED_JSON = [
    None,
    "",
    "<html>oops</html>",
    "{'id': 1}",
    '{"results": [{"id": 1}',
    '{"results": [1]} trailing',
    '{"results": [1]}]',
    '{"results": [1]}, 5',
    '{"results": [1]}{"results": [2]}',
    '{"results": [NaN]}',
    '{"results": [1,]}',
    '{"results": [01]}',
    '{"results": ["raw\ttab"]}',
]
ABSENT = object()


def write_tables(output_dir, **rows_by_table):
    """Write every raw table, empty unless rows are given, and return the output directory."""
    for table in TABLES:
        fields = [definition.split() for definition in table.schema.split(",")]
        schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
        rows = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table.name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=7):
    factory = RowFactory(seed)
    return write_tables(
        output_dir, **{table.name: getattr(factory, table.name)() for table in TABLES}
    )


class RowFactory(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.25):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def number_text(self, max_value):
        return self.mostly(
            str(self.randint(1, max_value)), EDGE_CASE_NUMBERS + INVALID_NUMBERS
        )

    def json_object(self, **members):
        return {key: value for key, value in members.items() if value is not ABSENT}

    def shop_events(self):
        # The first timestamp falls in a DST gap in America/New_York.
        timestamps = [
            datetime(2026, 3, 8, 2, 30, 0, 123456),
            datetime(1969, 12, 31, 23, 59, 59),
            None,
        ]
        rows = [
            (
                BIG_ID + i,
                self.choice([1, 1, 1, None, BIG_ID, self.randint(2, 30)]),
                self.mostly(
                    self.choice(["order_paid", "order_paid", "tap"]),
                    EDGE_CASE_TEXTS + ["TAP"],
                ),
                self.choice(timestamps),
                self.mostly(
                    self.randint(1, 400) / 4, [None, float("nan"), 0.0, -5.0, 1e7, 1e-9]
                ),
            )
            for i in range(200)
        ]
        return rows + rows[:5] + [rows[7]] * 30

    def access_logs(self):
        timestamps = [
            f"2026-05-0{day}T{hour}:00:00" for day in (4, 5) for hour in range(10, 14)
        ]
        invalid_timestamps = [
            None,
            "",
            "-",
            "2026-05-04",
            "2026-05-04T0",
            "🐌026-05-04T07:00:00",
        ]
        return [
            (
                1000 - i,
                self.mostly(f"192.0.2.{self.randint(1, 40)}", EDGE_CASE_TEXTS),
                self.mostly(self.choice(timestamps), invalid_timestamps),
                self.mostly("GET", EDGE_CASE_TEXTS),
                self.mostly(f"/{self.choice('aAbcdefg')}", EDGE_CASE_TEXTS),
                self.mostly("200", [None, "", "500", "503", " 500", "5xx", "404"], 0.5),
                self.number_text(3_000_000_000),
                self.mostly(
                    "agent", EDGE_CASE_TEXTS + ['"', "\r", "#x", "\x00", "x" * 30_000]
                ),
            )
            for i in range(200)
        ]

    def order_fields(self):
        edge_case_categories = [*EDGE_CASE_TEXTS, "toys", "region", "a.`b"]
        category = self.mostly(self.choice(["Toys", "Pantry"]), edge_case_categories)
        return [
            self.mostly(f"W{self.randint(1, 150)}", [None, ""], 0.05),
            self.mostly(f"2026-03-{self.randint(1, 20):02}", EDGE_CASE_DATES),
            self.mostly(
                self.choice(["Norvale", "Estmoor", "Far"]),
                EDGE_CASE_TEXTS + ["norvale"],
            ),
            category,
            self.number_text(9),
            None if category == "🐌" else self.number_text(400_000),
            self.mostly(self.choice(["0", "0.25", "0.125"]), [None, "", "8%", ".5"]),
        ]

    def order_export(self):
        self.orders = [self.order_fields() for _ in range(160)]
        return [(500 - i, *fields) for i, fields in enumerate(self.orders)]

    def order_feed(self):
        rows = [
            (
                order_id or "W0",
                date(2026, 3, self.randint(1, 9)),
                region,
                (
                    category
                    if category in ("Toys", "toys", "Pantry")
                    else self.choice("ABCDEFGHIJ")
                ),
                (
                    int(quantity)
                    if quantity in tuple("123456789")
                    else self.choice([0, -2, 900])
                ),
                self.mostly(price, [f"{price}.001", f"{price}0"]),
                None,
                date(2026, 3, self.choice([16, 23])),
            )
            for order_id, _, region, category, quantity, price, _ in self.orders[20:]
        ]
        priced = [
            (*rows[0][:3], name, 1, "9", 0.0, date(2026, 3, 16))
            for name in "ABCDEFGHIJ"
        ]
        # The first delivery's only order has no valid price, so its report is rejected.
        unpriced = (
            "W999",
            date(2026, 3, 1),
            None,
            "Toys",
            1,
            "ask",
            None,
            date(2026, 3, 9),
        )
        return [
            *rows,
            *rows[:3],
            *priced,
            (*priced[0][:3], "toys", *priced[0][4:]),
            unpriced,
        ]

    def order_files(self):
        edge_case_texts = [
            None,
            "",
            "\ufeff",
            "\n\r\n",
            "order_id,category,quantity,unit_price",
            '\ufeff\r\n"order_id",category,quantity,"unit_price"\r\n\r\n""\r\n,\r\n \r\n',
            "n,big,x,day,none,\n+1,9223372036854775808,1e3,2024-02-29,,\n 2 ,1,2,,\n",
            '"line\nbreak",order_id\n"""",""""""\n',
        ]
        texts = edge_case_texts + [self.csv_text() for _ in range(40)]
        return [(i, f"upload_{i % 9}.csv", text) for i, text in enumerate(texts)]

    def csv_text(self):
        def format_line(fields):
            return ",".join(
                (
                    '"' + field.replace('"', '""') + '"'
                    if self.random() < 0.2 or set(field) & set(',"\r\n')
                    else field
                )
                for field in fields
            )

        columns = [*tables.ORDER_EXPORT.columns[1:], "note", " category", "Quantity"]
        header = self.sample(columns, self.randint(8, 10))
        lines = [format_line(header)]
        for _ in range(self.randint(0, 6)):
            record = dict(
                zip(
                    columns,
                    [*self.order_fields(), self.choice(EDGE_CASE_TEXTS), "x", "1"],
                )
            )
            fields = [record[name] or "" for name in header]
            lines.append(
                format_line(self.mostly(fields, [fields[:3], fields + ["surplus"], []]))
            )
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff"])
            + line_ending.join(lines)
            + line_ending * self.randint(0, 2)
        )

    def region_managers(self):
        return [
            ("Norvale", "Ada"),
            ("Estmoor", "Ada"),
            (" ", "Bo"),
            ("", "Cy"),
            ("Nowhere", "Di"),
        ]

    def user_pages(self):
        envelopes = ["null", "7", "[]", '[{"results": []}]', "{}", '{"Results": [1]}']
        envelopes += [
            '{"results": null}',
            '{"results": "[1]"}',
            '{"results": {"id": 1}}',
        ]
        envelopes += [
            ' \n{"results": []}\t',
            '{"results": [1, 1.0, "1", 1e2, true, null, [], {}]}',
        ]
        pages = [
            json.dumps(
                {
                    "count": 1,
                    "results": [self.user() for _ in range(self.randint(0, 14))],
                },
                indent=self.choice([None, 2]),
                ensure_ascii=self.random() < 0.5,
            )
            for _ in range(70)
        ]
        bodies = MALFORMED_JSON + envelopes + pages
        return [
            (page_id, datetime(2026, 5, 4), body) for page_id, body in enumerate(bodies)
        ]

    def user(self):
        def sample_field(default, *edge_cases):
            return self.mostly(default, [ABSENT, None, *edge_cases], 0.12)

        profile = self.json_object(
            country=sample_field("XA", "", "xa", 5),
            tier=sample_field("plus", " PLUS\t", "", " ", ["plus"]),
            score=sample_field(
                45.5, 0, 100, 100.5, -1, "7.5", " 1e1 ", "150", "high", "NaN", True, [1]
            ),
        )
        return self.json_object(
            id=sample_field(self.randint(1, 99), -1, BIG_ID, 1.0, "1", True, 1e22),
            username=sample_field("ada", "", " \u3000", 'a "b" \\', 5, {}),
            email=sample_field(
                "a@b.example", "a@b", "a@@b.c", "a@b.c\n", "a b@c.d", "é@b..", "", 1
            ),
            age=sample_field(33, 0, 120, -1, 121, 2**40, 33.0, "33", False),
            is_active=sample_field(self.random() < 0.5, 1, "true"),
            signup_date=sample_field(
                "2024-02-29", *EDGE_CASE_DATES, "2024-02-29T00:00:00", 20240229
            ),
            profile=sample_field(profile, "plus", [], {}),
            tags=sample_field(
                ["tea", "tea"], [], "tea", ["a", 7, None], [["a"]], [1] * 12, {"0": "a"}
            ),
            Email=self.mostly(ABSENT, [1]),
        )

    def product_requests(self):
        rows = [
            (
                self.choice(
                    [0, -3, BIG_ID, self.randint(1, 120), self.randint(1, 120)]
                ),
                datetime(2026, 3, 7)
                + timedelta(hours=self.choice([0, 23.999, 26.5, 50])),
            )
            for _ in range(600)
        ]
        return rows + rows[:9]

    def product_replies(self):
        return [
            (
                key,
                call_no,
                self.mostly(100, [3000, 3001], 0.15),
                self.mostly(200, [None, 203, 299, 300, 404, 503], 0.4),
                self.mostly(
                    self.product(),
                    MALFORMED_JSON + ["null", "[]", '"name"', " 7 "],
                    0.2,
                ),
            )
            for key in [BIG_ID, -3, *range(0, 130)]
            for call_no in [0, 1, 2, 3, 4, 5, 6, 8, 13]
            if self.random() < 0.6
        ]

    def product(self):
        def sample_field(default, *edge_cases):
            return self.mostly(default, [ABSENT, None, True, *edge_cases])

        return json.dumps(
            self.json_object(
                id=sample_field(
                    12,
                    12.0,
                    "12",
                    " 12 ",
                    "1.2e1",
                    12.5,
                    "x",
                    BIG_ID,
                    str(BIG_ID),
                    [12],
                ),
                name=sample_field("Lamp", "", ' 9" x, "y"\n', 5),
                category=sample_field(
                    " Toys ", "\tTOYS\n", " Décor\u3000", "  ", "a  b", ["x"]
                ),
                price=sample_field(
                    self.randint(1, 99) / 4,
                    0,
                    -1,
                    "2.5",
                    " 1e1 ",
                    "-2",
                    "1,5",
                    "NaN",
                    7,
                ),
            )
        )

    def subscriber_fields(self, genders, contracts):
        def sample_field(default, *edge_cases):
            return self.mostly(
                default, [None, "", " ", "NA", "N/A", "null", *edge_cases], 0.2
            )

        return (
            sample_field(self.choice(genders)),
            sample_field("0", "0.0", "-0", "no"),
            sample_field(str(self.randint(0, 9)), "2.5", "1e1", " 3 ", "1e30"),
            sample_field(str(self.randint(-20, 400) / 4), *INVALID_NUMBERS),
            sample_field("none", "n/a"),
            sample_field(self.choice(contracts), "na", "  ", "monthly"),
            sample_field(self.choice(["Card", "Cheque, mailed"]), *EDGE_CASE_TEXTS),
            self.number_text(9),
        )

    def subscribers(self):
        return [
            (
                f"S{i}",
                *self.subscriber_fields("FM", ["Monthly", "Annual"]),
                self.mostly(
                    self.choice("001"), [None, "NA", "2", "1.0", " 0 ", "yes"], 0.15
                ),
            )
            for i in range(150)
        ]

    def new_subscribers(self):
        return [
            (f"N{i}", *self.subscriber_fields("FMX", ["Monthly", "Weekly"]))
            for i in range(60)
        ]
