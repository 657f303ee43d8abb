"""Explicit schemas for all inputs.

Schema inference is avoided because it needs an extra scan and its result depends on the sample.
Timestamps are stored in UTC without a time zone, and Spark reads them as UTC with these schemas.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_MANIFEST_LINE_FIELDS = {"line_id": LONG, "identifier": TEXT, "identifier_year": INT}

SHIP_HEADERS = struct_type(
    **_MANIFEST_LINE_FIELDS,
    carrier_code=TEXT,
    vessel_country_code=TEXT,
    vessel_name=TEXT,
    port_of_unlading=TEXT,
    estimated_arrival_date=TEXT,
    foreign_port_of_lading_qualifier=TEXT,
    foreign_port_of_lading=TEXT,
    manifest_quantity=LONG,
    manifest_unit=TEXT,
    weight=DOUBLE,
    weight_unit=TEXT,
    measurement=DOUBLE,
    measurement_unit=TEXT,
    record_status_indicator=TEXT,
    place_of_receipt=TEXT,
    port_of_destination=TEXT,
    foreign_port_of_destination_qualifier=TEXT,
    foreign_port_of_destination=TEXT,
    conveyance_id_qualifier=TEXT,
    conveyance_id=TEXT,
    in_bond_entry_type=TEXT,
    mode_of_transportation=TEXT,
    **{f"secondary_notify_party_{number}": TEXT for number in range(1, 11)},
    actual_arrival_date=TEXT,
)

SHIP_HAZMAT = struct_type(
    **_MANIFEST_LINE_FIELDS,
    container_number=TEXT,
    hazmat_sequence_number=TEXT,
    hazmat_code=TEXT,
    hazmat_class=TEXT,
    hazmat_code_qualifier=TEXT,
    hazmat_contact=TEXT,
    hazmat_page_number=TEXT,
    hazmat_flash_point_temperature=TEXT,
    hazmat_flash_point_temperature_negative_ind=TEXT,
    hazmat_flash_point_temperature_unit=TEXT,
    hazmat_description=TEXT,
)

SHIP_CARGO = struct_type(
    **_MANIFEST_LINE_FIELDS,
    container_number=TEXT,
    description_sequence_number=INT,
    piece_count=LONG,
    description_text=TEXT,
)

_COMMIT = struct_type(
    author=struct_type(name=TEXT, email=TEXT), distinct=BOOLEAN, message=TEXT, sha=TEXT
)
_EVENT_FIELDS = {
    "id": TEXT,
    "type": TEXT,
    "created_at": TEXT,
    "actor": struct_type(login=TEXT, display_login=TEXT),
    "org": struct_type(id=LONG, login=TEXT),
    "repo": struct_type(id=LONG, name=TEXT),
    "payload": struct_type(
        action=TEXT,
        comment=struct_type(id=LONG, body=TEXT),
        commits=ArrayType(_COMMIT),
        description=TEXT,
        master_branch=TEXT,
        member=struct_type(id=LONG, login=TEXT),
        pull_request=struct_type(id=LONG, title=TEXT),
        push_id=LONG,
        pusher_type=TEXT,
        ref=TEXT,
        ref_type=TEXT,
        size=LONG,
    ),
}
EVENT = struct_type(**_EVENT_FIELDS)
ARCHIVE_EVENTS = struct_type(**_EVENT_FIELDS, file_hour=TIMESTAMP)
ARCHIVE_LINES = struct_type(line_id=LONG, file_hour=TIMESTAMP, raw_line=TEXT)
MESSAGE_SAMPLES = struct_type(sample_id=LONG, message=TEXT, lang=TEXT)
WORLD_COMMITS = struct_type(
    commit_id=LONG, id=TEXT, type=TEXT, created_at=TEXT, message=TEXT
)

_SILVER_FILE_FIELDS = {"source_file": TEXT, "file_modified_at": TIMESTAMP}
FILE_COLUMNS = tuple(_SILVER_FILE_FIELDS)
POLLUTANTS = ("bc", "co", "no2", "o3", "pm10", "pm25", "so2")

AIR_READINGS = struct_type(
    location=TEXT,
    city=TEXT,
    country=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    utc_year=INT,
    utc_month=INT,
    utc_day=INT,
    utc_hour=INT,
    **{f"{pollutant}_ppm": DOUBLE for pollutant in POLLUTANTS},
    **_SILVER_FILE_FIELDS,
)

AIR_MEASUREMENT = struct_type(
    location=TEXT,
    city=TEXT,
    country=TEXT,
    coordinates=struct_type(latitude=DOUBLE, longitude=DOUBLE),
    date=struct_type(utc=TEXT),
    parameter=TEXT,
    value=DOUBLE,
    unit=TEXT,
)

WEATHER_READINGS = struct_type(
    lon=DOUBLE,
    lat=DOUBLE,
    temp=DOUBLE,
    feels_like=DOUBLE,
    humidity=DOUBLE,
    sea_level=DOUBLE,
    grnd_level=DOUBLE,
    wind_speed=DOUBLE,
    wind_gust=DOUBLE,
    datetime=LONG,
    **_SILVER_FILE_FIELDS,
)

# The 25 documented fields of a weather API response.
WEATHER_RESPONSE_BODY = struct_type(
    weather=ArrayType(struct_type(id=INT, main=TEXT, description=TEXT)),
    base=TEXT,
    visibility=LONG,
    dt=LONG,
    timezone=LONG,
    id=LONG,
    name=TEXT,
    cod=TEXT,
    coord=struct_type(lon=DOUBLE, lat=DOUBLE),
    main=struct_type(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=DOUBLE,
        humidity=DOUBLE,
    ),
    wind=struct_type(speed=DOUBLE, deg=DOUBLE, gust=DOUBLE),
    clouds=struct_type(all=DOUBLE),
    sys=struct_type(type=LONG, id=LONG, country=TEXT, sunrise=LONG, sunset=LONG),
)

WEATHER_RESPONSES = struct_type(site_id=LONG, run_at=TIMESTAMP, body=TEXT)

POLL_SITES = struct_type(
    site_id=LONG,
    city=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    list_index=INT,
    state=TEXT,
    country=TEXT,
    candidates=ArrayType(
        struct_type(name=TEXT, state=TEXT, country=TEXT, lat=DOUBLE, lon=DOUBLE)
    ),
)

FEED_OBJECTS = struct_type(
    object_key=TEXT,
    bucket_name=TEXT,
    modified_at=TIMESTAMP,
    content_type=TEXT,
    body=TEXT,
)
NOTIFICATIONS = struct_type(
    message_id=TEXT, channel=TEXT, published_at=TIMESTAMP, envelope=TEXT
)
SILVER_NOTICES = struct_type(notice_id=LONG, published_at=TIMESTAMP, envelope=TEXT)

INPUTS = {
    "ship_headers": SHIP_HEADERS,
    "ship_hazmat": SHIP_HAZMAT,
    "ship_cargo": SHIP_CARGO,
    "archive_events": ARCHIVE_EVENTS,
    "archive_lines": ARCHIVE_LINES,
    "message_samples": MESSAGE_SAMPLES,
    "air_readings": AIR_READINGS,
    "weather_readings": WEATHER_READINGS,
    "weather_responses": WEATHER_RESPONSES,
    "poll_sites": POLL_SITES,
    "feed_objects": FEED_OBJECTS,
    "notifications": NOTIFICATIONS,
    "silver_notices": SILVER_NOTICES,
    "world_commits": WORLD_COMMITS,
}
