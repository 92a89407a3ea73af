"""Explicit schemas. Avoiding schema inference saves a scan and keeps types stable."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sensorlake.config import POLLUTANTS

_TEXT = StringType()
_NUMBER = DoubleType()
_TIME = TimestampNTZType()
_CITY_FIELDS = {
    "city_slug": _TEXT,
    "city_name": _TEXT,
    "state": _TEXT,
    "latitude": _NUMBER,
    "longitude": _NUMBER,
}


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def hourly(pollutants: Mapping[str, str] = POLLUTANTS) -> StructType:
    """Return the schema of the provider's parallel arrays: one of times and one per pollutant."""
    return _struct(
        time=ArrayType(_TEXT), **dict.fromkeys(pollutants.values(), ArrayType(_NUMBER))
    )


def payload(pollutants: Mapping[str, str] = POLLUTANTS) -> StructType:
    """Return the schema of a full provider response."""
    hourly_schema = hourly(pollutants)
    return _struct(
        latitude=_NUMBER,
        longitude=_NUMBER,
        generationtime_ms=_NUMBER,
        utc_offset_seconds=IntegerType(),
        timezone=_TEXT,
        timezone_abbreviation=_TEXT,
        elevation=_NUMBER,
        hourly_units=_struct(**dict.fromkeys(hourly_schema.names, _TEXT)),
        hourly=hourly_schema,
    )


def snapshot(**payload_fields: DataType) -> StructType:
    """Return the raw snapshot schema with only the requested payload fields."""
    return _struct(
        **_CITY_FIELDS,
        fetched_at_utc=_TEXT,
        source=_TEXT,
        payload=_struct(**payload_fields)
    )


def bronze(pollutants: Iterable[str] = POLLUTANTS) -> StructType:
    """Return the bronze schema: one row per index in a snapshot's hourly arrays."""
    value_fields = dict.fromkeys(pollutants, _NUMBER)
    return _struct(
        **_CITY_FIELDS,
        ts_utc=_TIME,
        **value_fields,
        fetched_at_utc=_TIME,
        source=_TEXT,
        filename=_TEXT
    )


def silver(pollutants: Iterable[str] = POLLUTANTS) -> StructType:
    """Return the published silver schema: one row per city and hour, partitioned by ``month``."""
    value_fields = dict.fromkeys(pollutants, _NUMBER)
    return _struct(
        **_CITY_FIELDS,
        ts_utc=_TIME,
        **value_fields,
        fetched_at_utc=_TIME,
        quality_flag=_TEXT,
        month=DateType()
    )


CITIES = _struct(**_CITY_FIELDS)
RAW_FILES = _struct(filename=_TEXT, landed_at=_TIME, body=_TEXT)
QUARANTINE = _struct(filename=_TEXT, verdict=_TEXT, body=_TEXT)
LEDGER = _struct(filename=_TEXT, stored_in=_TEXT, status=_TEXT)
FETCH_ATTEMPTS = _struct(
    attempt_id=LongType(),
    run_started_at=_TIME,
    city_slug=_TEXT,
    fetched_at_utc=_TIME,
    http_status=IntegerType(),
    error_text=_TEXT,
    payload=payload(),
)
INDEX_BANDS = _struct(
    pollutant=_TEXT,
    conc_low=_NUMBER,
    conc_high=_NUMBER,
    index_low=IntegerType(),
    index_high=IntegerType(),
    category=_TEXT,
)
CATEGORY_COLOURS = _struct(category=_TEXT, colour=_TEXT)
