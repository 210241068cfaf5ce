"""Small edge-case tables with low key cardinality, so rows and changes often share a key.

All names, numbers, files and request bodies are synthetic test data, including the malformed ones.
"""

import csv
import datetime
import io
import json
import math
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from yearwise import schema
from yearwise.sources.tables import DECLARED_SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
SENT_AT = datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC)
STORED_NAMES = [
    "Avalon",
    "AVALON",
    "Élan",
    "Elan",
    'St. "B", (North)',
    " Padded ",
    "Idle",
    "",
    "x" * 100,
]
NEW_NAMES = [
    "Newland",
    "NEWLAND",
    "Otherland",
    "otherland",
    "Third",
    "y" * 101,
    " Avalon",
    None,
]
CURRENCIES = ["Crown", "crown", " Crown\t", None, "c" * 50, "c" * 51, "c" * 51]
INVALID_NUMBERS = [
    "",
    "NA",
    "NaN",
    "Infinity",
    "12d",
    "1,0",
    "1e999",
    "0x1p3",
    "-",
    "1 2",
    "١٢",
    'a "b", c',
]


class EdgeCaseTableBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def figure(self, name, null_rate=0.2):
        if self.chance(null_rate):
            return None
        if name == "population":
            return self.random.randrange(1000, 10**7)
        return (
            0.0
            if "rate" in name and self.chance(0.2)
            else round(self.random.uniform(-50, 4000), 3)
        )

    def figures(self, names, null_rate=0.2):
        return {name: self.figure(name, null_rate) for name in names}

    def padded(self, text):
        return (
            self.pick(["", " ", "\t", NO_BREAK_SPACE])
            + text
            + self.pick(["", " ", "\N{EM SPACE}"])
        )

    def wide_panel(self):
        row_counts = {
            "Avalon": 170,
            "avalon": 20,
            "Élan": 32,
            "Zeta": 27,
            "Flat": 25,
            "Empty": 14,
            "": 9,
        }
        row_counts |= {
            "One": 1,
            "Two": 2,
            "Three": 3,
            "Five": 5,
            "Six": 6,
            "z" * 101: 12,
            "Aaa": 16,
            None: 6,
        }
        rows = []
        for country_id, (name, row_count) in enumerate(row_counts.items()):
            for i in range(row_count):
                row = self.figures(schema.MEASURES)
                if self.chance(0.1):
                    row[self.pick(["gdp", "exports"])] = self.pick(
                        [math.nan, math.inf, -math.inf]
                    )
                if name == "Flat":
                    row |= {"gdp": 0.1, "population": 7, "exports": 0.3}
                if name in ("Empty", "") or (
                    name == "Avalon" and (i < 30 or 70 < i < 120 or i > 150)
                ):
                    row["gdp"] = None
                row |= {
                    "country_id": None if self.chance(0.04) else country_id,
                    "country_name": name if name is None else self.padded(name),
                    "currency": self.pick(CURRENCIES),
                    "year": (
                        None
                        if row_count > 6 and self.chance(0.04)
                        else 2000 + i * 20 // max(row_count, 20)
                    ),
                    "changes_in_inventories": None,
                }
                rows.append(row)
        self.random.shuffle(rows)
        return [row | {"row_id": 3 * i - 50} for i, row in enumerate(rows)]

    def countries(self):
        return [
            {
                "country_id": 8 - i,
                "country_name": name,
                "currency": self.pick(CURRENCIES[:5]),
            }
            for i, name in enumerate(STORED_NAMES)
        ]

    def facts(self, measures):
        keys = [
            (country_id, year)
            for country_id in (0, 1, 3, 4, 5, 6, 7, 8)
            for year in range(2022 - 3 * country_id, 2023)
            if self.chance(0.8)
        ]
        ids = self.random.sample(range(-5, 400), len(keys))
        return [
            {"id": row_id, "country_id": country_id, "year": year}
            | self.figures(measures)
            for row_id, (country_id, year) in zip(ids, keys)
        ]

    def economic_records(self):
        rows = []
        for _ in range(330):
            row = {
                "_id": f"{self.random.getrandbits(95):024x}",
                "country_id": self.pick([None, 1, 2, 77]),
                "country_name": self.pick(["Avalon"] * 6 + STORED_NAMES + [None]),
                "currency": self.pick(CURRENCIES),
                "year": self.pick([None, 0, 10000, *[2021] * 6, *range(2012, 2023)]),
                "trade": self.figures(["ama_exchange_rate", "imf_exchange_rate"]),
            }
            row |= {
                parent: self.figures(names, 0.4)
                for parent, names in schema.SUB_DOCUMENTS.items()
            }
            null_structs = [
                parent
                for parent in (*schema.SUB_DOCUMENTS, "trade")
                if self.chance(0.2)
            ]
            rows.append(row | dict.fromkeys(null_structs))
        return rows

    def changes(self, id_column, ids):
        rows = []
        for seq in self.random.sample(range(-100, 2000), 420):
            measures = self.random.sample(
                schema.REQUEST_MEASURES, self.pick([0, 0, 1, 5])
            )
            measures += self.random.sample(
                schema.REQUEST_MEASURES[:5], self.pick([0, 1, 1, 2])
            )
            row = {
                "seq": seq,
                "sent_at": SENT_AT,
                "op": self.pick(["create"] * 5 + ["update"] * 5 + ["delete"]),
                id_column: self.pick(ids),
                "country_name": self.pick(["avalon"] * 5 + STORED_NAMES + NEW_NAMES),
                "currency": self.pick(CURRENCIES),
                "year": self.pick([None, 2019, 2020, 2021, 2021, 2021, 2022, 2023]),
            }
            if row["op"] == "update" and self.chance(0.3):
                row[id_column] = ids[0]
            rows += [
                row | {name: self.pick([0.0, 1.5, 1.9, -2.7]) for name in measures}
            ] * self.pick([1, 1, 2])
        self.random.shuffle(rows)
        return rows

    def number_text(self, name):
        value = self.figure(name, 0)
        valid_numbers = [
            str(value),
            f"{value:e}",
            self.padded(f"{value:+}"),
            "5.",
            "-.5",
        ]
        return self.pick(INVALID_NUMBERS if self.chance(0.25) else valid_numbers)

    def panel_file(self):
        columns = [name for name in schema.CSV_HEADERS if not self.chance(0.05)] + [
            "note"
        ]
        self.random.shuffle(columns)
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.pick(["\n", "\r\n"])
        )
        writer.writerow(
            [self.padded(schema.CSV_HEADERS.get(name, name)) for name in columns]
        )
        for _ in range(self.pick([0, 3, 40, 60])):
            cells = {name: self.number_text(name) for name in schema.MEASURES} | {
                "country_id": self.pick(
                    ["1", " 2", "+3", "-4", "005", "6000000000", "1.0", "9" * 20, "NA"]
                ),
                "country_name": self.padded(
                    self.pick(STORED_NAMES + ["NA", "y" * 101, "back\\", '"'])
                ),
                "currency": self.pick(["NA", "", "Crown", "c" * 51]),
                "year": self.pick(
                    ["2019", "2020 ", "2021", "2021", "0", "20x1", "3000000000", ""]
                ),
                "note": 'says "so", twice',
            }
            row = [cells[name] for name in columns]
            writer.writerow(self.pick([row] * 8 + [row[:-4], row + ["7", "8"], []]))
        return self.pick(["", chr(0xFEFF)]) + buffer.getvalue()

    def panel_files(self):
        return [
            {
                "file_id": file_id,
                "file_name": "same.csv",
                "sent_at": SENT_AT,
                "csv_text": text,
            }
            for file_id, text in zip(
                range(95, -20, -10), [self.panel_file() for _ in range(11)] + [""]
            )
        ]

    def json_value(self, name):
        edge_cases = [
            None,
            self.number_text(name),
            self.number_text(name),
            True,
            [1],
            {"value": 1},
        ]
        return self.pick(edge_cases) if self.chance(0.12) else self.figure(name, 0)

    def json_text(self, value):
        text = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.chance(0.5)
        )
        malformed = [
            text[:-1],
            text + " x",
            text + text,
            text.replace('"', "'"),
            text + "]",
            f"{text},{text}",
        ]
        return (
            self.pick(malformed)
            if self.chance(0.12)
            else self.pick(["", "\n  "]) + text
        )

    def payload_body(self):
        country = self.pick(STORED_NAMES[:5] + [None, 7])
        missing_field = self.pick(
            [None] * 8 + ["Date", "GDP", "Exports", "Final_consumption_expenditure"]
        )
        extra_fields = self.pick([{}] * 5 + [{"gdp": 1}, {"Tariff_rate": 0.5}])
        records = []
        for i in range(self.pick([1, 7, 8, 9, 20, 30, 30])):
            date = f"{self.random.randrange(2000, 2012)}-0{self.pick('12')}-01"
            invalid_date = self.pick(
                [None, "", "2001-02-30", "2001-1-01", "0000-01-01", date + "\n", 2001]
            )
            record = {
                field: self.json_value(name)
                for name, field in schema.FLAT_MEASURES.items()
            } | {
                "Country": country,
                "Year": self.pick([2000 + i, str(2000 + i), 2000.5, "next"]),
                "Date": invalid_date if self.chance(0.08) else date,
            }
            record |= {"record_id": i} if missing_field is None else {"id": f"{i:024x}"}
            record |= extra_fields if self.chance(0.7) else {}
            records.append(
                {
                    k: v
                    for k, v in record.items()
                    if k != missing_field and not self.chance(0.01)
                }
            )
        records += self.pick([[], [], [None, 3, '{"GDP": 1}', []]])
        return self.json_text(
            self.pick([records, {"count": 1, "data": records, "country": country}])
        )

    def api_payloads(self):
        empty_bodies = [
            None,
            "",
            " ",
            "null",
            "5",
            "[]",
            "[1, null]",
            "[{}]",
            '{"data": []}',
            '{"detail": "no"}',
        ]
        bodies = (
            empty_bodies
            + ['{"data": {"GDP": 1}}']
            + [self.payload_body() for _ in range(70)]
        )
        return [
            {"payload_id": i - 3, "sent_at": SENT_AT, "body": body}
            for i, body in enumerate(bodies)
        ]

    def write_requests(self):
        rows = []
        for request_id in range(500):
            measures = self.random.sample(
                schema.REQUEST_MEASURES, self.pick([0, 1, 2, 4])
            )
            body = {name: self.json_value(name) for name in measures} | {
                "country_name": self.pick([" Élan "] * 8 + [None, 5, ["a"], ""]),
                "currency": self.pick(["Crown"] * 6 + [None, 1, False]),
                "year": self.pick(
                    [2020] * 8 + [2020.0, "2020", None, 2020.5, "2020.0", True, 2**40]
                ),
                "GDP": "ignored",
            }
            text = self.json_text(
                {k: v for k, v in body.items() if not self.chance(0.08)}
            )
            ids = ["12", "-3", "a" * 24, "A1" * 12, "1" * 24] * 2 + [
                None,
                "1.5",
                "a" * 24 + "\n",
                "g" * 24,
            ]
            row = {
                "request_id": request_id,
                "sent_at": SENT_AT,
                "store": self.pick(["relational", "document"]),
                "op": self.pick(["create", "create", "update", "update", "delete"]),
                "target_id": self.pick(ids),
                "body": self.pick(
                    [text] * 20
                    + [None, "", "null", "[]", f"[{text}]", "{}", '{"gdp": NaN}']
                ),
            }
            rows.append(row)
        return rows

    def read_requests(self):
        dates = [
            "2013-12-31",
            "2013-01-01",
            "2019-06-30",
            "2021-02-28",
            "2021-01-01",
            "2030-01-01",
        ] * 2
        dates += [None, "2021-02-29", "2021", " 2021-01-01", "0000-01-01"]
        countries = (
            [self.padded(name.upper()) for name in STORED_NAMES]
            + ["avalon"] * 6
            + [None, "A.*", "%"]
        )
        return [
            {
                "request_id": request_id,
                "sent_at": SENT_AT,
                "store": self.pick(["relational", "document"]),
                "endpoint": self.pick(["all", "latest", "range", "range"]),
                "country": self.pick(countries),
                "start_date": self.pick(dates),
                "end_date": self.pick(dates),
            }
            for request_id in range(400)
        ]

    def events(self):
        rows = []
        for _ in range(120):
            timestamp = datetime.datetime(
                2024, self.pick([1, 3]), 31, 23, 59, 59, self.random.randrange(4)
            )
            row = {
                "event_id": self.random.randrange(30),
                "ts": None if self.chance(0.05) else timestamp,
                "user_id": self.pick([1, 1, 1, 2, 3, None]),
                "value": self.pick(
                    [None, math.nan, math.inf, *[self.random.random()] * 4]
                ),
            }
            rows += [row] * self.pick([1] * 15 + [2, 40])
        return rows


def write_edge_case_tables(output_dir, bundles, seed=7):
    builder = EdgeCaseTableBuilder(seed)
    records = builder.facts(schema.INDICATORS)
    documents = builder.economic_records()
    record_ids = [row["id"] for row in records if row["year"] >= 2018] + [None, 999]
    document_ids = [row["_id"] for row in documents[:40]]
    document_ids += [
        document_ids[1].upper(),
        document_ids[2] + " ",
        "f" * 24,
        "short",
        None,
    ]
    tables = {
        "countries": builder.countries(),
        "economic_indicators": records,
        "exchange_rates": builder.facts(schema.RATES),
        "economic_records": documents,
        "record_changes": builder.changes("record_id", record_ids),
        "document_changes": builder.changes("document_id", document_ids),
    }
    for name in (
        "wide_panel",
        "panel_files",
        "api_payloads",
        "write_requests",
        "read_requests",
        "events",
    ):
        tables[name] = getattr(builder, name)()
    for name, rows in tables.items():
        arrow_schema = (
            to_arrow_schema(DECLARED_SCHEMAS[name])
            if name in DECLARED_SCHEMAS
            else None
        )
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), f"{output_dir}/{name}.parquet"
        )
    shutil.copyfile(bundles, f"{output_dir}/model_bundles.parquet")
