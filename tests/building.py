"""Builders for small test input tables. All data is synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blockflow.schemas import INPUT_SCHEMAS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<name: string, value: string>>": pa.list_(
        pa.struct([("name", pa.string()), ("value", pa.string())])
    ),
}

_ids = count(1)


def write_rows(path, table_name, rows):
    """Write dicts to one Parquet file using the schema of `table_name`. Missing columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(folder, **tables):
    """Write all input tables and return their directory. Tables not provided are empty."""
    for name in INPUT_SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def jan(day, hour=0, minute=0, second=0):
    """Return a datetime in January 2024. Days outside 1-31 roll over into other months."""
    return datetime(2024, 1, 1) + timedelta(day - 1, second, minutes=minute, hours=hour)


def base_url(series_id):
    return f"https://feeds.example/{series_id}"


def series(series_id, zone_id=1, start=jan(1)):
    start_date = start and start.date()
    return dict(
        series_id=series_id,
        zone_id=zone_id,
        base_url=base_url(series_id),
        start_date=start_date,
    )


def block(start, high=150, mean=100, low=50, index="low", *, series_id=1, length=DAY):
    return dict(
        series_id=series_id,
        from_date=start,
        to_date=start and start + length,
        intensity_max=high,
        intensity_average=mean,
        intensity_min=low,
        intensity_index=index,
    )


def to_tuples(*rows):
    return [tuple(row.values()) for row in rows]


def make_staged_block(block_row, loaded_at, load_id=None, pos=0, run=jan(1)):
    load_id = load_id or next(_ids)
    return dict(
        block_row, loaded_at=loaded_at, load_id=load_id, pos=pos, run_date=run.date()
    )


def reading(ts, intensity, received_at=None, *, series_id=1, forecast=None):
    return dict(
        reading_id=next(_ids),
        series_id=series_id,
        ts=ts,
        intensity=intensity,
        forecast=forecast,
        received_at=received_at or ts,
    )


def record(block_row):
    """Convert a block row to the API response format."""
    bounds = {
        bound: f"{block_row[f'{bound}_date']:%Y-%m-%dT%H:%MZ}"
        for bound in ("from", "to")
    }
    stat_names = ("max", "average", "min", "index")
    return dict(
        bounds, intensity={name: block_row[f"intensity_{name}"] for name in stat_names}
    )


def make_response_body(*blocks):
    return json.dumps({"data": [record(block_row) for block_row in blocks]})


def stats_url(first_day, last_day, series_id=1, hours=24):
    date_range = f"{first_day:%Y-%m-%d}T00:00Z/{last_day:%Y-%m-%d}T23:59Z"
    return f"{base_url(series_id)}/stats/{date_range}/{hours}"


def make_response(
    body, fetched_at=jan(2), *, run=jan(1), status=200, series_id=1, **overrides
):
    """Build a row compatible with the schemas of both response tables."""
    return {
        "request_id": next(_ids),
        "series_id": series_id,
        "job": "daily",
        "endpoint": "beers",
        "run_start": run,
        "fetched_at": fetched_at,
        "url": stats_url(run, run + DAY, series_id),
        "status": status,
        "body": body,
        **overrides,
    }
