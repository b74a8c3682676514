"""Small test tables with frequent edge-case values, ties, duplicates and one hot key per key type.

All data is synthetic, including the deliberately corrupted pages and records.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from milepost.schemas import LANDED_TABLES
from tests.support import HEADER, make_arrow_table

HOT_LINK, HOT_OBJECT, HUGE_ID = 7, 5, 2**53 + 1
CATEGORIES = [
    *"EFFFKKKKPPRSS",
    "Europaveg",
    "e",
    "x",
    "X",
    "F ",
    "",
    "year",
    "a.b`c'",
    None,
]
POSITIONS = [0.0, 0.1, 0.125, 0.15, 0.25, 0.5, 0.525, 0.75, 1.0]
MAINTENANCE_VALUES = [
    "ja",
    "nei",
    " JA ",
    "Nei",
    "",
    "NA",
    'a "b", c',
    "x\ny",
    "x\r\ny",
    "\\",
    "på 🚧",
    None,
]
TIMES = [
    "2025-07-01",
    "2025-07-01T02:00:00+02:00",
    "2025-07-01 00:00:00.000001",
    " 2024-12-31T23:30:00-01:00 ",
    "2023-03-12T02:30:00Z",
    "2023-02-30",
    "10:00:00",
    "",
    None,
]
GEOMETRIES = [
    "LINESTRING (0 0, 3 4)",
    "LINESTRING Z( 0 0 9 ,30 40 1,30 -1e2 1 )",
    "LINESTRING (1 1, 1 1)",
    "LINESTRING (0 0, 3 4, 5",
    "LINESTRING EMPTY",
    "linestring (0 0, 3 4)",
    "POINT (1 2)",
    "",
    None,
]
HEADERS = [
    "year",
    '\ufeff"year",vegvedlikehold,veglenkesekvensid',
    "rand_float,year,relativ_posisjon,vegvedlikehold",
    "year,year",
    "year,kilde",
    "Year,rand_float",
    "year,",
    "",
]
BAD_FIELDS = [
    "2024.5",
    "40,5",
    "70d",
    '"open',
    "2021",
    "2027",
    "2027",
    "",
    "inf",
    " ",
    "1e20",
]
BAD_BODIES = [
    '{"objekter": [{"id": 1}',
    "<html>closed</html>",
    "[]",
    '{"objekter": [{}]} x',
    None,
]


def generate_tables(seed: int) -> dict[str, list]:
    """Generate the rows for every table, keyed by table name."""
    generator = _DataGenerator(seed)
    fetches = [generator.fetch(fetch_id) for fetch_id in range(1, 31)]
    pages = [
        page
        for fetch in fetches + [{"fetch_id": 99}]
        for page in generator.pages(fetch)
    ]
    generator.shuffle(pages)
    limits = [generator.speed_limit() for _ in range(150)]
    files = [
        generator.file_lines(150 if i == 0 else generator.randrange(6))
        for i in range(50)
    ]
    files += [files[1], files[1], files[2], files[2][::-1], []]
    return {
        "incidents": [generator.incident(i) for i in range(600)],
        "speed_limits": [*limits, *limits[:10], {}, {}],
        "road_objects": [
            {
                "record_id": i,
                "received_at": generator.moment(),
                **generator.road_object(str),
            }
            for i in range(400)
        ],
        "api_fetches": fetches,
        "api_pages": [
            {"page_id": page_id, **page} for page_id, page in enumerate(pages)
        ],
        "incident_files": [
            (file_id, "inbox/a.csv", datetime(2026, 11, generator.choice([1, 15, 20])))
            for file_id in range(len(files))
            if file_id != 9
        ],
        "incident_lines": [
            (file_id, _line_number(file_id, line_index), text)
            for file_id, lines in enumerate(files)
            for line_index, text in enumerate(lines)
        ],
    }


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in LANDED_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _line_number(file_id: int, line_index: int) -> int:
    """Return the 1-based line number. File 50 has numbering gaps and file 8 is missing line 1."""
    return {50: 1 + 2 * line_index, 8: 2 + line_index}.get(file_id, 1 + line_index)


class _DataGenerator(Random):
    def mostly(self, default, edge_cases, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def link(self):
        return self.mostly(
            self.randrange(1, 120), [HOT_LINK] * 8 + [None, -3, HUGE_ID], 0.4
        )

    def object_id(self):
        return self.mostly(
            self.randrange(1, 250), [HOT_OBJECT] * 5 + [None, -1, HUGE_ID], 0.3
        )

    def limit(self):
        return self.choice([30.0, 50.0, 50.0, 50.0, 80.0, 80.0, 62.5, 0.0, None])

    def county(self):
        return self.choice([61, 61, 62, 63, 64, 65, 66, None])

    def moment(self):
        return datetime(2025, 12, 30) + timedelta(
            hours=12 * self.randrange(8), microseconds=self.choice([0, 1])
        )

    def incident(self, index):
        return {
            "id": f"{index // 2 * 7919 % 1000:03x}",
            "created_at": self.moment(),
            "updated_at": self.moment(),
            "veglenkesekvensid": self.link(),
            "relativ_posisjon": self.mostly(
                self.choice(POSITIONS), [None, -1.0, 94.3, self.random()], 0.3
            ),
            "vegvedlikehold": self.mostly(
                self.choice(["ja", "nei"]), MAINTENANCE_VALUES, 0.4
            ),
            "rand_float": self.choice([0.0, 0.05, 0.1, 0.5, 1.0, -0.5, None]),
            "year": self.choice(
                [2022, 2024, 2026] if index % 2 else [2025, 2025, 2019, 2028]
            ),
        }

    def speed_limit(self):
        return {
            "nvdb_id": self.object_id(),
            "vegkategori": self.choice(CATEGORIES),
            "fylke": self.mostly(self.county(), [70]),
            "kommune": self.choice([6101, 6102, 6201, 6301, 6302, None]),
            "veglenkesekvensid": self.link(),
            "startdato": self.choice(
                [datetime(1960, 1, 1), datetime(2023, 3, 12, 2, 30), None]
            ),
            "sist_modifisert": self.choice([datetime(2025, 7, 1), self.moment(), None]),
            "geometri_wkt": self.mostly(self.choice(GEOMETRIES[:2]), GEOMETRIES, 0.5),
            "fartsgrense": self.limit(),
        }

    def road_object(self, encode):
        """Generate a road object. ``encode`` is ``str`` for landed data, identity for JSON."""

        def make_number(value):
            if value is None:
                return None
            return self.mostly(
                encode(value), [f" {value} ", f"{value}e0", f"{value}x", "", "0.5"]
            )

        def make_array(factory, sizes=(1, 1, 1, 2, 3, 0)):
            items = [
                self.mostly(factory(), [None], 0.05) for _ in range(self.choice(sizes))
            ]
            return self.mostly(items, [None], 0.03)

        def make_placement():
            start, end = self.mostly(
                sorted(self.choices(POSITIONS, k=2)), [(0.5, 0.25), (0.5, 1.5)]
            )
            bounds = {
                "startposisjon": make_number(start),
                "sluttposisjon": make_number(end),
            }
            return {"veglenkesekvensid": make_number(self.link()), **bounds}

        def make_property():
            names = ["FARTSGRENSE", "Fartsgrense ", "ÅRSAK", "årsak", None]
            return {
                "navn": self.mostly("Fartsgrense", names, 0.3),
                "verdi": make_number(self.limit()),
            }

        def make_timestamp():
            return self.mostly(
                f"{self.randrange(2020, 2028)}-01-{self.randrange(10, 14)}", TIMES, 0.4
            )

        fields = {
            "lokasjon": {
                "vegsystemreferanser": make_array(
                    lambda: {"vegsystem": {"vegkategori": self.choice(CATEGORIES)}}
                ),
                "fylker": make_array(lambda: make_number(self.county())),
                "kommuner": make_array(
                    lambda: make_number(self.choice([6101, 6102, 2**31]))
                ),
                "stedfestinger": make_array(make_placement),
            },
            "metadata": {
                "startdato": make_timestamp(),
                "sist_modifisert": make_timestamp(),
            },
            "geometri": {"wkt": self.choice(GEOMETRIES)},
            "egenskaper": make_array(make_property),
        }
        nullable_fields = {
            name: self.mostly(value, [None], 0.03) for name, value in fields.items()
        }
        return {"id": make_number(self.object_id()), **nullable_fields}

    def fetch(self, fetch_id):
        return {
            "fetch_id": fetch_id,
            "started_at": self.moment(),
            "base_url": "https://roads.example/d1",
            "object_type": self.mostly(105, [540]),
            "inkluder": self.choice([None, "", "a,b"]),
            "srid": self.choice([None, "", " *~å+%7E "]),
            "fylke": self.choice(
                [None, "", "x", "61", "62.0", "63", "64", "65", "66", "67", "68"]
            ),
            "endret_etter": self.choice([None, "", "2025-07-01T02:00:00+02:00"]),
        }

    def pages(self, fetch):
        """Yield paginated responses that may fail, end early, loop or contain a duplicate href."""
        page_count = 40 if fetch["fetch_id"] == 1 else self.randrange(10)
        error_rate = 0 if fetch["fetch_id"] == 1 else 0.04
        for index in range(page_count):
            extra_fields = [
                {},
                {"kvalitet": {"målt": None}},
                {"a.b": 1, "a": {"b": None}},
                {"s": '{"t": 1}'},
            ]
            objects = [
                self.mostly(
                    self.road_object(lambda value: value) | self.choice(extra_fields),
                    [None],
                    0.02,
                )
                for _ in range(self.randrange(1, 4))
            ]
            last_page_hrefs = [None, None, "", "", "p1", "p2", "gone"]
            next_href = (
                f"p{index + 1}"
                if index + 1 < page_count
                else self.choice(last_page_hrefs)
            )
            payload = {
                "objekter": self.mostly(objects, [[], None], error_rate),
                "metadata": self.mostly(
                    {"neste": {"href": next_href}}, [None, {"neste": None}], error_rate
                ),
            }
            yield {
                "fetch_id": fetch["fetch_id"],
                "href": self.mostly(
                    f"p{index}" if index else None, [None, "", "p1"], error_rate
                ),
                "fetched_at": self.moment(),
                "status": self.mostly(200, [500, None], error_rate),
                "body": self.mostly(json.dumps(payload), BAD_BODIES, error_rate),
            }

    def file_lines(self, record_count):
        header = HEADER if record_count > 100 else self.mostly(HEADER, HEADERS, 0.5)
        columns = header.lstrip("\ufeff").replace('"', "").split(",")
        error_rate = 0 if record_count > 100 else 0.05
        lines = [header]
        for _ in range(record_count):
            maintenance_value = self.choice(MAINTENANCE_VALUES) or "null"
            values = {
                "veglenkesekvensid": str(self.link()),
                "relativ_posisjon": self.choice(["0.5", " .25 ", "1e-3", '"NaN"']),
                "vegvedlikehold": self.choice(
                    ['"' + maintenance_value.replace('"', '""') + '"', '5" rør', " ja"]
                ),
                "year": self.choice(["2022", "2024.0", '"2026"', " 2026"]),
            }
            fields = [
                self.mostly(values.get(name, "0.5"), BAD_FIELDS, error_rate)
                for name in columns
            ]
            record = ",".join(fields)
            lines.append(self.mostly(record, ["", fields[0], record + ","], error_rate))
        return lines
