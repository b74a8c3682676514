"""Table schemas. Column names are Norwegian to match the source feeds and their consumers.

``veglenkesekvensid`` is a road link, ``fartsgrense`` a speed limit, ``vegkategori`` a road
category, ``fylke`` a county and ``kommune`` a municipality. All timestamps are in UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LINK_ID_COLUMN = "veglenkesekvensid"
SPEED_LIMIT_OBJECT_TYPE = 105
INITIAL_YEARS = (2022, 2023, 2024, 2025, 2026)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def make_struct(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from ``base_fields`` followed by a nullable field per keyword argument."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


SPEED_LIMITS = make_struct(
    nvdb_id=BIGINT,
    vegkategori=TEXT,
    fylke=INT,
    kommune=INT,
    veglenkesekvensid=BIGINT,
    startdato=TIME,
    sist_modifisert=TIME,
    geometri_wkt=TEXT,
    fartsgrense=DOUBLE,
)
SPEED_LIMIT_KEY = ("nvdb_id",)

INCIDENT_FIELDS = make_struct(
    veglenkesekvensid=BIGINT,
    relativ_posisjon=DOUBLE,
    vegvedlikehold=TEXT,
    rand_float=DOUBLE,
    year=INT,
)
INCIDENTS = make_struct(
    *make_struct(id=TEXT, created_at=TIME, updated_at=TIME), *INCIDENT_FIELDS
)
INCIDENT_KEY = ("id", "year")
INCIDENT_REQUIRED = ("id", "created_at", "updated_at", "year")

# All leaf fields are strings, so a malformed value invalidates one field, not the whole object.
ROAD_OBJECT = make_struct(
    id=TEXT,
    lokasjon=make_struct(
        vegsystemreferanser=ArrayType(
            make_struct(vegsystem=make_struct(vegkategori=TEXT))
        ),
        fylker=ArrayType(TEXT),
        kommuner=ArrayType(TEXT),
        stedfestinger=ArrayType(
            make_struct(veglenkesekvensid=TEXT, startposisjon=TEXT, sluttposisjon=TEXT)
        ),
    ),
    metadata=make_struct(startdato=TEXT, sist_modifisert=TEXT),
    geometri=make_struct(wkt=TEXT),
    egenskaper=ArrayType(make_struct(navn=TEXT, verdi=TEXT)),
)
ROAD_OBJECTS = make_struct(
    *make_struct(record_id=BIGINT, received_at=TIME), *ROAD_OBJECT
)

API_FETCHES = make_struct(
    fetch_id=BIGINT,
    started_at=TIME,
    base_url=TEXT,
    object_type=INT,
    inkluder=TEXT,
    srid=TEXT,
    segmentering=TEXT,
    trafikantgruppe=TEXT,
    fylke=TEXT,
    endret_etter=TEXT,
)
API_PAGES = make_struct(
    page_id=BIGINT, fetch_id=BIGINT, href=TEXT, fetched_at=TIME, status=INT, body=TEXT
)

INCIDENT_FILES = make_struct(file_id=BIGINT, file_path=TEXT, arrived_at=TIME)
INCIDENT_LINES = make_struct(file_id=BIGINT, line_no=BIGINT, line_text=TEXT)

LANDED_TABLES = {
    "incidents": INCIDENTS,
    "speed_limits": SPEED_LIMITS,
    "road_objects": ROAD_OBJECTS,
    "api_fetches": API_FETCHES,
    "api_pages": API_PAGES,
    "incident_files": INCIDENT_FILES,
    "incident_lines": INCIDENT_LINES,
}
