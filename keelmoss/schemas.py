"""Explicit schemas for all input and stored tables. Schemas are never inferred from data."""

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
TIME = TimestampType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Event types as returned by the tracking service. Values must match exactly.
PORT_VISIT, LOITERING, ENCOUNTER, GAP = EVENT_TYPES = (
    "port_visit",
    "loitering",
    "encounter",
    "gap",
)

# The service's event feeds, in download order.
FEEDS = ("PORT_VISIT", "LOITERING", "ENCOUNTER", "GAP")

# Grid variable names: sea-surface temperature in kelvin and chlorophyll-a in mg/m3.
SST, CHL = "analysed_sst", "CHL"

# Schemas for the JSON bodies of saved API response pages.

_IDENTITY_RECORD = struct_of(
    imo=TEXT,
    ssvid=TEXT,
    shipname=TEXT,
    flag=TEXT,
    callsign=TEXT,
    transmissionDateFrom=TEXT,
    transmissionDateTo=TEXT,
)
VESSEL_ENTRY_SCHEMA = struct_of(
    registryInfo=ArrayType(
        struct_of(
            _IDENTITY_RECORD,
            geartypes=ArrayType(TEXT),
            lengthM=DOUBLE,
            tonnageGt=DOUBLE,
        )
    ),
    selfReportedInfo=ArrayType(struct_of(_IDENTITY_RECORD, id=TEXT)),
    combinedSourcesInfo=ArrayType(struct_of(vesselId=TEXT)),
)
EVENT_ENTRY_SCHEMA = struct_of(
    id=TEXT,
    type=TEXT,
    start=TEXT,
    end=TEXT,
    vessel=struct_of(id=TEXT),
    position=struct_of(lat=DOUBLE, lon=DOUBLE),
    distances=struct_of(
        startDistanceFromShoreKm=DOUBLE,
        endDistanceFromShoreKm=DOUBLE,
        startDistanceFromPortKm=DOUBLE,
        endDistanceFromPortKm=DOUBLE,
    ),
    regions=struct_of(eez=ArrayType(TEXT), majorFao=ArrayType(TEXT)),
)

# Column groups shared by input and stored tables.

VESSEL_IDENTITY_SCHEMA = struct_of(
    vessel_id=TEXT,
    imo=TEXT,
    mmsi=TEXT,
    ship_name=TEXT,
    flag=TEXT,
    call_sign=TEXT,
    vessel_type_query=TEXT,
    vessel_type_gfw=TEXT,
    length_m=DOUBLE,
    tonnage_gt=DOUBLE,
    tx_date_from=TEXT,
    tx_date_to=TEXT,
)
_EVENT_BASE_SCHEMA = struct_of(
    event_id=TEXT, vessel_id=TEXT, event_type=TEXT, start_time=TIME, end_time=TIME
)
_EVENT_LOCATION_SCHEMA = struct_of(
    lat=DOUBLE,
    lon=DOUBLE,
    dist_from_shore_start_km=DOUBLE,
    dist_from_shore_end_km=DOUBLE,
    dist_from_port_start_km=DOUBLE,
    dist_from_port_end_km=DOUBLE,
    eez=TEXT,
    major_fao=TEXT,
)
RAW_EVENT_SCHEMA = struct_of(_EVENT_BASE_SCHEMA, _EVENT_LOCATION_SCHEMA)
GRID_POINT_SCHEMA = struct_of(
    obs_time=TIME, lat_idx=INT, lon_idx=INT, latitude=DOUBLE, longitude=DOUBLE
)

# Input schemas, keyed by table name.

INPUT_SCHEMAS = {
    "search_scope": struct_of(search_rank=LONG, query_type=TEXT, query_flag=TEXT),
    "vessel_pages": struct_of(
        page_id=LONG,
        query_type=TEXT,
        query_flag=TEXT,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "event_pages": struct_of(
        page_id=LONG,
        request_id=LONG,
        feed=TEXT,
        page_offset=LONG,
        fetched_at=TIME,
        http_status=INT,
        body=TEXT,
    ),
    "vessels": struct_of(VESSEL_IDENTITY_SCHEMA, loaded_at=TIME),
    "vessel_events": struct_of(RAW_EVENT_SCHEMA, loaded_at=TIME),
    "sst_cells": struct_of(GRID_POINT_SCHEMA, analysed_sst=DOUBLE),
    "chl_cells": struct_of(GRID_POINT_SCHEMA, chl=DOUBLE),
    "hull_inspections": struct_of(
        inspection_id=LONG, vessel_id=TEXT, inspected_at=TIME, fouled_pct=DOUBLE
    ),
    "land_mask": struct_of(lat_cell=LONG, lon_cell=LONG, is_land=BOOLEAN),
}

# Read schemas for raw grids, which have coordinates but no grid indices.
RAW_GRID_SCHEMAS = {
    name: StructType(
        [
            field
            for field in INPUT_SCHEMAS[name]
            if field.name not in ("lat_idx", "lon_idx")
        ]
    )
    for name in ("sst_cells", "chl_cells")
}

# Output schemas of the five pipeline stages. A ``loaded_at`` column is added to each on write.

VESSELS_SCHEMA = struct_of(VESSEL_IDENTITY_SCHEMA, usable=BOOLEAN)
EVENTS_SCHEMA = struct_of(
    _EVENT_BASE_SCHEMA, struct_of(duration_hrs=DOUBLE), _EVENT_LOCATION_SCHEMA
)
VOYAGES_WITHOUT_ID_SCHEMA = struct_of(
    vessel_id=TEXT,
    port_departure_time=TIME,
    port_arrival_time=TIME,
    days_at_sea=DOUBLE,
    from_lat=DOUBLE,
    from_lon=DOUBLE,
    to_lat=DOUBLE,
    to_lon=DOUBLE,
    from_eez=TEXT,
    to_eez=TEXT,
)
VOYAGES_SCHEMA = struct_of(struct_of(voyage_id=LONG), VOYAGES_WITHOUT_ID_SCHEMA)
ENVIRONMENTAL_SCHEMA = struct_of(
    id=LONG,
    voyage_id=LONG,
    vessel_id=TEXT,
    mid_lat=DOUBLE,
    mid_lon=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    sst_celsius=DOUBLE,
    chl_mg_m3=DOUBLE,
)
SIGNALS_SCHEMA = struct_of(
    vessel_id=TEXT,
    total_days_at_sea=DOUBLE,
    n_voyages=LONG,
    avg_days_per_voyage=DOUBLE,
    total_loitering_hrs=DOUBLE,
    total_gap_hrs=DOUBLE,
    avg_sst_celsius=DOUBLE,
    avg_chl_mg_m3=DOUBLE,
)
SCORES_SCHEMA = struct_of(
    SIGNALS_SCHEMA,
    sst_weight=DOUBLE,
    chl_weight=DOUBLE,
    fouling_exposure_score=DOUBLE,
    risk_category=TEXT,
)

# The temperature and chlorophyll grids combined in long format.
OCEAN_CELLS_SCHEMA = struct_of(
    struct_of(variable_name=TEXT, obs_month=DATE), GRID_POINT_SCHEMA, cell_value=DOUBLE
)
