"""Generate a small snapshot of edge-case rows. All data, including malformed text, is synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common. The
data is skewed: about a third of the rows share one case and one location.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starload import schemas

EPOCH = date(1970, 1, 1)
DAYS = [date(2023, 3, 11) + timedelta(n) for n in range(3)] * 3 + [
    date(2014, 12, 31),
    date(2022, 3, 12),
    date(2023, 4, 9),
    date(2023, 11, 5),
    date(2023, 12, 31),
    date(2024, 1, 1),
    None,
]
TIMES = [
    time(0),
    time(2, 30),
    time(8),
    time(8, 30),
    time(14),
    time(17),
    time(23, 59, 59),
    None,
]
POINTS = [
    *((44.25 + step * 0.0003, -52.2) for step in range(8)),
    *((44.25 + step * 0.001, -52.21 + step * 0.001) for step in range(4)),
    (44.25000005, -52.20000005),
    (-0.0001, -0.0001),
    (0.0001, 0.0),
    (10.0, 179.9999),
    (10.0, -179.9999),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (0.0, 0.0),
    (442.5, -52.2),
    (44.25, None),
    (None, None),
]
TEXTS = {
    "on_time": ["ONTIME", "OVERDUE", None],
    "case_status": ["OPEN", "CLOSED", "CLOSED", None],
    "closure_reason": [
        "Resolved: ok",
        " no access :x",
        "Done",
        "5: x",
        ": x",
        " ",
        "é😀" * 200,
        None,
    ],
    "case_title": ["HOLE", " hole\t", "A|B", "", "NOT AVAILABLE", None],
    "subject": ["ROADS", None],
    "reason": ["SURFACE"] * 4 + [None],
    "type": ["HOLE", "HOLE", "RAT", "LAMP", None],
    "queue": ["NORTH", "SOUTH", None],
    "department": ["ROAD", "PARK", None],
    "location": ['6" pit, "deep"', "Straße \\", None],
    "fire_district": ["3", "3.0", "2147483648", None],
    "pwd_district": ["1ABC", "UNKNOWN", None],
    "city_council_district": ["+3", None],
    "police_district": ["B-12", "", None],
    "neighborhood": ["DOCKS", " docks", "HILL", None],
    "neighborhood_services_district": ["03", None],
    "ward": ["WARD 3", "WARD3", " 3", None],
    "precinct": ["0301", None],
    "location_street_name": ["1 ELM ST"] * 3
    + [
        "INTERSECTION ELM ST & OAK ST & ASH ST",
        "INTERSECTION & OAK ST",
        "12 INTERSECTION RD",
        "",
        None,
    ],
    "location_zipcode": ["09901", "09901", " ", None],
    "source": ["APP", " app", "WEB", "FAX", "", None],
}
MALFORMED = {
    "open_dt": ["2023-02-30 01:00:00", "2023-03-11", "2023-03-11T01:00:00"],
    "sla_target_dt": [
        "2023-03-11 24:00:00",
        "2023-03-11 01:00:00.5",
        "2023-3-11 01:00:00",
    ],
    "closed_dt": ["2023-03-11 23:59:60", "soon"],
    "location_zipcode": ["09901-1234", "2147483648", "٣", "-12", "+0009901"],
    "latitude": ["44,25", "NaN", "1d", "4.4e1", ".5", "5."],
    "longitude": ["Infinity", "0x1p3", "-", "1e"],
}


def write_snapshot(folder: Path, seed: int = 0, size: int = 600) -> str:
    gen = _RandomDataGenerator(seed)
    tables = {
        "request_lines": (schemas.EXTRACT_LINES, gen.lines(size // 2)),
        "bronze_requests": (schemas.BRONZE, gen.many(gen.bronze, size // 2)),
        "silver_requests": (schemas.EPOCH_SILVER, gen.many(gen.silver, size)),
        "fact_request": (schemas.FACT, gen.many(gen.fact, size)),
        "dim_source": (schemas.DIM_SOURCE, gen.many(gen.source, 5)),
        "dim_request_dtl": (schemas.DIM_REQUEST_DTL, gen.many(gen.classification, 40)),
        "dim_location": (
            schemas.DIM_LOCATION,
            [gen.busiest(), *gen.many(gen.location, 70)],
        ),
        "dim_location_dtl": (schemas.DIM_LOCATION_DTL, gen.many(gen.districts, 40)),
    }
    for name, (schema, rows) in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema))
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(folder)


class _RandomDataGenerator(random.Random):
    def many(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 8) + rows[:1] * (count // 8)

    def pick(self, choices):
        return {name: self.choice(values) for name, values in choices.items()}

    def case_id(self, min_id):
        return self.choices(
            ["100", "", " 101", str(self.randrange(min_id, min_id + 120))],
            [9, 1, 1, 19],
        )[0]

    def key(self, upper_bound):
        return self.choice([-1, *range(2, upper_bound)])

    def silver(self):
        row = self.pick(TEXTS) | dict(
            zip(("latitude", "longitude"), self.choice(POINTS))
        )
        for name in schemas.SILVER_DATETIME_PREFIXES:
            day = self.choice(DAYS)
            time_of_day = self.choice(TIMES)
            row[f"{name}_date"] = day and (day - EPOCH).days
            row[f"{name}_time"] = (
                time_of_day
                and (
                    time_of_day.hour * 3600
                    + time_of_day.minute * 60
                    + time_of_day.second
                )
                * 1000
            )
        created_date = self.choice(
            [date(2023, 3, 13), date(2023, 12, 31), date(2025, 12, 1)]
        )
        return row | {
            "case_enquiry_id": self.case_id(100),
            "db_created_datetime": (created_date - EPOCH).days * 86_400_000
            + self.choice([-1, 0, 7_200_001]),
            "db_modified_datetime": self.choice([None, None, 5]),
            "created_by": self.choice(["system", None]),
            "modified_by": "",
            "process_id": 1,
        }

    def bronze(self, malformed_share=0.04):
        row = dict.fromkeys(schemas.BRONZE.names) | self.pick(TEXTS)
        row["case_enquiry_id"] = self.choice(
            [None, "Case_Enquiry_Id", *[self.case_id(180)] * 20]
        )
        for name in schemas.SILVER_DATETIME_PREFIXES:
            day = self.choice(DAYS)
            time_of_day = self.choice(TIMES)
            row[f"{name}_dt"] = day and time_of_day and f"\t{day} {time_of_day} "
        for name, degrees in zip(("latitude", "longitude"), self.choice(POINTS)):
            row[name] = "" if degrees is None else str(degrees)
        invalid = {
            name: bad
            for name, bad in MALFORMED.items()
            if self.random() < malformed_share
        }
        return row | self.pick(invalid)

    def lines(self, count):
        def make_csv_record(quoting, **options):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
                self.bronze(**options).values()
            )
            return buffer.getvalue()

        header = ",".join(schemas.BRONZE.names)
        quoted = [make_csv_record(csv.QUOTE_ALL) for _ in range(count)]
        blank_row = "," * 29
        edge_cases = [
            "",
            " \t",
            header.upper(),
            '"case_enquiry_id",cut',
            blank_row,
            blank_row[1:],
        ]
        edge_cases += [
            blank_row + ",",
            "#1" + blank_row,
            blank_row + '"APP',
            'a"b' + blank_row,
        ]
        files = {
            "dirty.csv": [
                "﻿" + header,
                *quoted,
                *edge_cases,
                *(line[:-7] for line in quoted[:9]),
            ],
            "sound file=2.csv": [
                header,
                *(
                    make_csv_record(csv.QUOTE_MINIMAL, malformed_share=0)
                    for _ in range(40)
                ),
            ],
            "_renamed.csv": ["Case,Opened" + blank_row[1:], "7" + blank_row],
            "empty.csv": [header],
        }
        return [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]

    def fact(self):
        row = {}
        for role in ("open", "sla", "close"):
            day = self.choice(DAYS)
            time_of_day = self.choice(TIMES)
            row[f"{role}_date"] = (
                day
                if role == "open"
                else day and datetime.combine(day, time_of_day or time())
            )
            row[f"{role}_date_key"] = (
                int(f"{day:%Y%m%d}") if day and day.year >= 2015 else -1
            )
            row[f"{role}_time_key"] = (
                int(f"{time_of_day:%H%M%S}") if time_of_day else -1
            )
        duplicate = f"Duplicate: see case {self.randrange(30, 170)}."
        return row | {
            "request_id": self.choice([7, self.randrange(400), self.randrange(400)]),
            "case_enquiry_id": self.case_id(40),
            "request_dtl_key": self.key(33),
            "source_key": self.key(7),
            "location_key": self.choice([1, self.key(64), self.key(64)]),
            "location_dtl_key": self.key(33),
            "closure_reason": self.choice(
                [duplicate, *TEXTS["closure_reason"]] + [duplicate] * 3
            ),
            "status": self.choice(TEXTS["case_status"]),
            "on_time": self.choice(TEXTS["on_time"]),
        }

    def source(self):
        return {
            "source_key": self.randrange(2, 6),
            "source": self.choice(["APP", "WEB", "app"]),
        }

    def classification(self):
        columns = schemas.DIM_REQUEST_DTL.names[1:]
        labels = {name: self.choice(TEXTS[name]) or "Not Available" for name in columns}
        return labels | {"request_dtl_key": self.randrange(2, 30)}

    def location(self):
        point = [
            None if degrees is None else Decimal(f"{degrees:.7f}")
            for degrees in self.choice(POINTS)
        ]
        choices = {
            "location_key": range(2, 60),
            "is_intersection": [0, 0, 1],
            "street_name1": [
                "1 ELM ST",
                "ELM ST",
                "OAK ST",
                "UNKNOWN",
                f"{self.randrange(9)} ASH ST",
            ],
            "street_name2": [None, None, "ELM ST", "OAK ST"],
            "neighborhood": ["DOCKS", "HILL", "Not Available", "Not Available"],
            "city": ["Port Avenmere"],
            "state": ["ZZ"],
            "zipcode": ["09901", None],
        }
        return self.pick(choices) | dict(zip(("latitude", "longitude"), point))

    def busiest(self):
        point = {"latitude": Decimal("44.25"), "longitude": Decimal("-52.2")}
        return self.location() | point | {"location_key": 1, "street_name1": "1 ELM ST"}

    def districts(self):
        numeric_columns = (
            "neighborhood_services_district",
            "fire_district",
            "city_council_district",
            "ward",
        )
        code_by_column = {
            "police_district": "B-1",
            "pwd_district": "1AB",
            "precinct": "0301",
        }
        choices = dict.fromkeys(numeric_columns, [3, -1]) | {
            name: [code, "UNKNOWN"] for name, code in code_by_column.items()
        }
        return self.pick(choices | {"location_dtl_key": range(2, 30)})
