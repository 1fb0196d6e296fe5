"""Helpers for building raw test rows and tables. All brands, IDs and metrics are synthetic."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave import SHOPPING

DAY_MILLIS = 86_400_000
NEW_YEAR = date(2024, 1, 1)
NEW_YEAR_MILLIS = 1_704_067_200_000


def day(number: int) -> date:
    """Return the date `number` days after 2024-01-01."""
    return NEW_YEAR + timedelta(days=number)


def runtime(load_day: float) -> int:
    """Return the time `load_day` days after 2024-01-01 00:00 UTC, in epoch milliseconds."""
    return NEW_YEAR_MILLIS + round(load_day * DAY_MILLIS)


def campaign_row(
    on=NEW_YEAR,
    campaign_id=1,
    name="Brand",
    clicks=1,
    loaded=1,
    store="US",
    currency="USD",
    **columns,
):
    """Build a typed raw campaign row, fetched and landed on day `loaded`. `columns` overrides entire columns."""
    return {
        "source_table": f"lake.raw.Acme_{store}_AdFeed_campaign",
        "customer": [{"currency_code": currency}],
        "campaign": [
            {"id": campaign_id, "name": name, "advertising_channel_type": "SEARCH"}
        ],
        "metrics": [{"clicks": clicks, "cost_micros": 1_000_000}],
        "segments": [{"date": on}],
        "_loader_user_id": 1,
        "_loader_batch_runtime": None if loaded is None else runtime(loaded),
        "_loader_batch_id": 1,
        "landed_at": datetime(2024, 1, 1) + timedelta(days=loaded or 0),
        **columns,
    }


def shopping_row(
    on=NEW_YEAR, item="sku-1", title="Mug", clicks=1, loaded=1, store="US", **columns
):
    """Build a typed raw product row."""
    return {
        **campaign_row(on, clicks=clicks, loaded=loaded),
        "source_table": f"lake.raw.Acme_{store}_AdFeed_shopping_performance_view",
        "customer": [{"resource_name": "customers/1", "currency_code": "USD"}],
        "ad_group": [{"id": 10, "name": "Kitchen"}],
        "segments": [{"date": on, "product_item_id": item, "product_title": title}],
        "shopping_performance_view": [{"resource_name": "customers/1/view"}],
        **columns,
    }


def as_json(row: dict, **columns) -> dict:
    """Convert a typed row to the JSON source format. `columns` overrides entire columns."""
    serialized = {
        name: json.dumps(value, default=str) if isinstance(value, list) else value
        for name, value in row.items()
    }
    renamed = {name.removeprefix("_"): value for name, value in serialized.items()}
    return {
        **renamed,
        "source_table": row["source_table"].replace("lake.", "vault.", 1),
        **columns,
    }


def make_repair(repair_id: int, row: dict, column: str, text: str | None) -> dict:
    """Build a repair record that sets one column of a raw JSON product row."""
    return {**row, "repair_id": repair_id, "column_name": column, "repaired_text": text}


def flat_table(spark, columns: str, rows):
    """Build a flattened product DataFrame from tuples of `columns` values. Other columns get defaults, mostly null."""
    extra_fields = StructType.fromDDL(
        "channel_type string, source_table string, landed_at timestamp_ntz"
    )
    schema = StructType([*SHOPPING.schema, *extra_fields])
    defaults = {
        "brand": "Acme",
        "store": "US",
        "date": NEW_YEAR,
        "campaign_id": 1,
        "product_item_id": "sku-1",
    }
    names = [
        "_loader_batch_runtime" if name == "runtime" else name
        for name in columns.split()
    ]
    records = [defaults | dict(zip(names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parquet_mtimes(location) -> dict:
    """Map each Parquet file under `location` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(location.url_path).rglob("*.parquet")
    }


def to_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame as a Counter of row tuples, optionally selecting only `columns`."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df, column: str) -> list:
    """Return the sorted values of a column, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def _records(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


_TEXT = pa.string()
_INTEGER = pa.int64()
_NUMBER = pa.float64()
_CAMPAIGN = {
    "id": _INTEGER,
    "name": _TEXT,
    "advertising_channel_type": _TEXT,
    "advertising_channel_sub_type": _TEXT,
}
_METRICS = _records(
    clicks=_INTEGER,
    conversions=_NUMBER,
    cost_micros=_INTEGER,
    conversions_value=_NUMBER,
    impressions=_INTEGER,
)
_RECORDS = {
    "campaign": {
        "customer": _records(currency_code=_TEXT),
        "campaign": _records(
            **_CAMPAIGN, url_custom_parameters=_records(key=_TEXT, value=_TEXT)
        ),
        "metrics": _METRICS,
        "segments": _records(date=pa.date32()),
    },
    "shopping": {
        "customer": _records(resource_name=_TEXT, currency_code=_TEXT),
        "campaign": _records(resource_name=_TEXT, **_CAMPAIGN),
        "ad_group": _records(resource_name=_TEXT, id=_INTEGER, name=_TEXT),
        "metrics": _METRICS,
        "segments": _records(
            date=pa.date32(), product_item_id=_TEXT, product_title=_TEXT
        ),
        "shopping_performance_view": _records(resource_name=_TEXT),
    },
}


def _raw_schema(record_types: dict[str, pa.DataType], prefix: str) -> pa.Schema:
    loader_fields = {
        f"{prefix}loader_{name}": _INTEGER
        for name in ("user_id", "batch_runtime", "batch_id")
    }
    return pa.schema(
        {
            "source_table": _TEXT,
            **record_types,
            **loader_fields,
            "landed_at": pa.timestamp("us"),
        }
    )


SCHEMAS = {
    **{f"{name}_raw": _raw_schema(records, "_") for name, records in _RECORDS.items()},
    **{
        f"{name}_raw_json": _raw_schema(dict.fromkeys(records, _TEXT), "")
        for name, records in _RECORDS.items()
    },
    "source_catalog": pa.schema(
        dict.fromkeys(
            ["source_table", "table_catalog", "table_schema", "table_name"], _TEXT
        )
        | {"created_at": pa.timestamp("us")}
    ),
    "shopping_json_repairs": pa.schema(
        {"repair_id": _INTEGER, "loader_batch_runtime": _INTEGER}
        | dict.fromkeys(
            ["source_table", *_RECORDS["shopping"], "column_name", "repaired_text"],
            _TEXT,
        )
    ),
    "exchange_rates": pa.schema(
        {
            "date": pa.date32(),
            "from_currency_code": _TEXT,
            "to_currency_code": _TEXT,
            "value": _NUMBER,
        }
    ),
    "timezone_offsets": pa.schema({"source_table": _TEXT, "offset_hours": _NUMBER}),
}


def write_file(path: Path, table: str, rows) -> None:
    """Write rows, given as dicts or as tuples, to one Parquet file with the schema of `table`."""
    schema = SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, also_listed=(), **tables) -> str:
    """Write stacked tables to `data_dir`. The catalog lists every source that has rows, plus `also_listed`.

    Canadian sources have a `created_at` of 2024-04-01; all others use 2024-01-01.
    """
    sources = {
        row["source_table"]
        for name, rows in tables.items()
        if "_raw" in name
        for row in rows
    }
    creation_times = {
        name: datetime(2024, 4 if "_CA_" in name else 1, 1)
        for name in sorted({*sources, *also_listed})
    }
    tables.setdefault(
        "source_catalog",
        [
            (name, *name.split("."), created_at)
            for name, created_at in creation_times.items()
        ],
    )
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
