"""Builders for small test inputs. All cities, readings and failures are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.config import POLLUTANTS

START = datetime(2025, 11, 1)
NOW = datetime(2025, 11, 10, 12)


def at_hour(hour: float | None) -> datetime | None:
    """Return the timestamp ``hour`` hours after ``START``."""
    return None if hour is None else START + timedelta(hours=hour)


def table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(schema: StructType, rows: Iterable[Mapping]) -> DataFrame:
    return SparkSession.active().createDataFrame(table(schema, rows), schema)


def city(
    slug: str = "alpha", latitude: float = 20.0, longitude: float = 80.0, **others
) -> dict:
    attributes = {"city_name": slug.title(), "state": "North"}
    return {
        "city_slug": slug,
        **attributes,
        "latitude": latitude,
        "longitude": longitude,
        **others,
    }


def cities(*rows: Mapping) -> DataFrame:
    return make_df(schemas.CITIES, rows)


def row(
    hour: float | None,
    pm2_5: float | None,
    fetched: float = 200,
    slug: str = "alpha",
    **others,
) -> dict:
    """Build a bronze row; ``hour`` and ``fetched`` are offsets in hours from ``START``."""
    return {
        **city(slug),
        "ts_utc": at_hour(hour),
        "pm2_5": pm2_5,
        "fetched_at_utc": at_hour(fetched),
        "source": "testfeed",
        "filename": filename(slug, fetched),
        **others,
    }


def bronze(*rows: Mapping) -> DataFrame:
    return make_df(schemas.bronze(), rows)


def readings(**series: Mapping[int, float] | Iterable[float]) -> DataFrame:
    """Build readings from each city's PM2.5 values, keyed by hour or listed from ``START``."""
    records = []
    for slug, values in series.items():
        by_hour = values.items() if isinstance(values, Mapping) else enumerate(values)
        records += [row(int(hour), float(value), slug=slug) for hour, value in by_hour]
    return bronze(*records)


def filename(slug: str, fetched: float) -> str:
    return (
        f"raw/{at_hour(fetched):%Y-%m-%d}/{slug}_{at_hour(fetched):%Y%m%dT%H%M%SZ}.json"
    )


def hourly(pm2_5: Mapping[int, float | None], **overrides) -> dict:
    """Build the provider's hourly arrays, with a constant default for the other pollutants."""
    defaults = {name: [900.0] * len(pm2_5) for name in POLLUTANTS.values()}
    times = [f"{at_hour(hour):%Y-%m-%dT%H:%M}" for hour in pm2_5]
    return {"time": times, **defaults, "pm2_5": list(pm2_5.values()), **overrides}


def make_raw_file(
    hourly_data: Mapping | None, fetched: float = 200, slug: str = "alpha", **fields
) -> dict:
    """Build a snapshot file record whose landing time equals its fetch time."""
    snapshot = {
        **city(slug),
        "fetched_at_utc": f"{at_hour(fetched).isoformat()}+00:00",
        "source": "testfeed",
        "payload": {"hourly": hourly_data},
        **fields,
    }
    return text_file(json.dumps(snapshot, indent=2), fetched, slug)


def text_file(body: str, fetched: float = 200, slug: str = "broken") -> dict:
    return {
        "filename": filename(slug, fetched),
        "landed_at": at_hour(fetched),
        "body": body,
    }


def raw_files(*files: Mapping) -> DataFrame:
    return make_df(schemas.RAW_FILES, files)


def land(root: Path, *files: Mapping) -> str:
    """Write files under ``root`` and return the path of the raw directory."""
    for file in files:
        path = root / file["filename"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())
    return str(root / "raw")


def read_folder_contents(folder: Path | str) -> dict[Path, bytes]:
    """Read every file under a folder so that tests can later check that none has changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def make_attempt(
    attempt_number: int,
    run_hour: float,
    slug: str,
    hourly_data: Mapping | None = None,
    **others,
) -> dict:
    """Build a fetch attempt that returned ``hourly_data``, or a timeout if it is None."""
    response_fields = {"http_status": 200, "payload": {"hourly": hourly_data}}
    return {
        "attempt_id": attempt_number,
        "run_started_at": at_hour(run_hour),
        "city_slug": slug,
        "fetched_at_utc": at_hour(run_hour)
        + timedelta(seconds=3, microseconds=attempt_number),
        **(
            {"error_text": f"timeout {attempt_number}"}
            if hourly_data is None
            else response_fields
        ),
        **others,
    }


def make_attempts_df(*rows: Mapping) -> DataFrame:
    return make_df(schemas.FETCH_ATTEMPTS, rows)
