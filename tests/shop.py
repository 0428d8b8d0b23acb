"""Small shops for the tests. All rows here, the corrupted dates too, are made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import schemas

SCHEMAS = {
    **{f"raw_{entity}": schema for entity, schema in schemas.HISTORY.items()},
    "live_sales": schemas.LIVE_SALES,
    "file_arrivals": schemas.FILE_ARRIVALS,
    "inventory_updates": schemas.INVENTORY_UPDATES,
    "product_updates": schemas.PRODUCT_UPDATES,
    "deliveries": schemas.DELIVERIES,
}

NAN = float("nan")

_FIRST_DAY = date(2024, 2, 19)
_LIVE_START = datetime(2024, 3, 8)
_PRODUCT_IDS = [-4, 0, *range(1, 25), 2**53, 2**53 + 1]
_PRICES = [
    10.0,
    19.99,
    10.0,
    250.5,
    None,
    3.33,
    10.0,
    0.0,
    19.99,
    NAN,
    10.0,
    -2.5,
    3.33,
    10.0,
]
_CATEGORIES = ["Tools"] * 8 + ["tools", "Tools ", "", None, "Décor", "Décor"]
_BAD_DATES = [
    None,
    "",
    "Invalid_Date_String",
    "invalid_date_string",
    " Invalid_Date_String",
    "2024-02-30 10:00:00",
    "05.03.2024 10:00",
    "2024-03-05x",
    "no clock " * 50,
]
_NONSTANDARD_TIMESTAMPS = [
    "2024-03",
    "2024-3-5",
    "2024-03-05",
    " 2024-03-05 10:00:00 ",
    "2024-03-05T23:30:00-09:00",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00:60",
    "2024-03-05 10:00:00.5",
    "2024-03-05 noon",
]
_FILE_NAMES = [
    "a.parquet",
    "b 1+2%20.parquet",
    "c/[d]{e,f}*.parquet",
    "_g=h:é.parquet",
    "",
    "z",
]


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows and schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Sequence[tuple], schema: StructType | str = schemas.SALES
) -> None:
    """Write a single Parquet file, simulating a point-of-sale or warehouse export."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_part_files(
    output_dir: Path,
    rows: Sequence[tuple],
    n_parts: int,
    schema: StructType = schemas.SALES,
) -> list[str]:
    """Write the rows round-robin to `n_parts` Parquet files and return the file names."""
    file_names = [f"part_{part}.parquet" for part in range(n_parts)]
    for part, file_name in enumerate(file_names):
        write_parquet_file(output_dir / file_name, rows[part::n_parts], schema)
    return file_names


def write_shop_inputs(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every shop input table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def _make_product(rng: random.Random, product_id: int, price: float | None) -> tuple:
    name = rng.choice([None, 'A "big"\tsaw\n', "Saw \U0001f6d2", "long " * 400, "Rake"])
    return (
        product_id,
        name,
        rng.choice(_CATEGORIES),
        price,
        rng.choice([1, 1, 2, 3, 77, None]),
    )


def _make_stock_record(rng: random.Random, day: date, product_id: int) -> tuple:
    date_str = str(day) if rng.random() < 0.93 else f"{day.year}-{day.month}-{day.day}"
    stock_level = rng.choice(
        [-50, -1, 0, 0, 1, 4, 9, 10, 15, 20, 21, 30, 31, 400, None]
    )
    return date_str, product_id, stock_level, rng.choice([10] * 9 + [0, -3, None])


def _make_checkout_sales(rng: random.Random, timestamp: datetime) -> list[tuple]:
    timestamp_str = (
        rng.choice(_BAD_DATES + _NONSTANDARD_TIMESTAMPS)
        if rng.random() < 0.15
        else str(timestamp)
    )
    customer_id = rng.choice([1, 1, 1, None, 999, *range(2, 40)])
    product_pool = rng.choice(
        [[1, 2, 3, 4, 5, 6], [6, 7, 8], [9, 10], [*_PRODUCT_IDS, 500, 501, None]]
    )
    return [
        (
            rng.randrange(1500),
            timestamp_str,
            product_id,
            customer_id,
            rng.choice([1, 1, 1, 2, 3, 5, 9, 40, 0, -1, None]),
            rng.choice([0.0, 0.0, 0.0, 0.05, 0.1, 0.2, 1.0, 1.37, -0.03, None]),
        )
        for product_id in rng.sample(
            product_pool, rng.randint(1, min(len(product_pool), 8))
        )
    ]


def _make_delivery(rng: random.Random, delivery_id: int) -> tuple:
    ordered_at = _LIVE_START - timedelta(rng.randrange(22))
    lead_time = rng.choice(
        [None, *(timedelta(hours=hours) for hours in (-24, 0, 72, 72, 81))]
    )
    return (
        delivery_id,
        rng.choice([*_PRODUCT_IDS[:22], 500, *[1] * 8]),
        rng.choice([1, 2, 77, None]),
        rng.choice([ordered_at, ordered_at, None]),
        None if lead_time is None else ordered_at + lead_time,
        rng.choice([1, 3, 4, 10, 10, 200, 0, -5, None]),
        rng.choice([2.0, 8.55, 9.0, 9.0, 15.0, 0.0, NAN, None]),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def odd_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shop tables with many nulls, duplicates, ties, orphaned keys, bad dates and boundary values."""
    rng = random.Random(seed)

    def sample_live_time(subsecond: bool = False) -> datetime:
        seconds = rng.choice(
            [0, 1, 59, 60, 2 * 3600 + 1800, 9 * 3600, 9 * 3600 + 300, 86_399]
        )
        micros = rng.choice([0, 0, 1, 500_000]) if subsecond else 0
        return _LIVE_START + timedelta(rng.choice([-3, 0, 1, 2, 2]), seconds, micros)

    def sample_historical_time() -> datetime:
        midnight = datetime.combine(_FIRST_DAY, datetime.min.time())
        return midnight + timedelta(
            rng.choice([*range(9), *range(10, 18)]), rng.randrange(86_400)
        )

    history = _add_duplicates(
        rng,
        [
            row
            for _ in range(260)
            for row in _make_checkout_sales(rng, sample_historical_time())
        ],
    )
    live_sales = _add_duplicates(
        rng,
        [
            row
            for _ in range(160)
            for row in _make_checkout_sales(rng, sample_live_time())
        ],
    )
    inventory_product_ids = [*_PRODUCT_IDS[1:], 500]
    inventory = [
        _make_stock_record(rng, _FIRST_DAY + timedelta(offset), product_id)
        for product_id in inventory_product_ids
        for offset in range(-1, 21)
        if rng.random() < 0.75
    ]
    return {
        "raw_sales": history,
        "raw_products": [
            _make_product(rng, *id_and_price)
            for id_and_price in zip(_PRODUCT_IDS, cycle(_PRICES))
        ],
        "raw_customers": [
            (
                customer_id,
                rng.choice(["Test buyer", None]),
                rng.choice(["Trade", "trade", "", None]),
            )
            for customer_id in range(1, 43)
        ],
        "raw_suppliers": [
            (1, "One", "Aland"),
            (2, None, None),
            (3, "", "aland"),
            (4, "Idle", ""),
        ],
        "raw_inventory": inventory
        + [("", 1, 5, 10), ("2024-02-30", 1, 5, 10), ("soon", 2, 0, 1)],
        "live_sales": [
            (
                *sale,
                rng.choice(["web", "app", None]) if file_name > "c" else None,
                file_name,
            )
            for sale in live_sales + history[:25]
            for file_name in [rng.choice(_FILE_NAMES)]
        ],
        "file_arrivals": _add_duplicates(
            rng,
            [
                (event_id, file_name, sample_live_time(subsecond=True))
                for event_id, file_name in enumerate(
                    [*_FILE_NAMES[:-1], "lost", "../a", "a.parquet", ""]
                )
            ],
        ),
        "inventory_updates": _add_duplicates(
            rng,
            [
                (
                    update_id,
                    sample_live_time(True),
                    *_make_stock_record(rng, sample_live_time().date(), product_id),
                )
                for update_id, product_id in enumerate(
                    rng.choices([*inventory_product_ids[:12], 600], k=200)
                )
            ],
        ),
        "product_updates": _add_duplicates(
            rng,
            [
                (
                    update_id,
                    sample_live_time(True),
                    *_make_product(rng, product_id, price),
                    rng.random() < 0.15,
                )
                for update_id, price in enumerate(rng.choices(_PRICES, k=160))
                for product_id in [
                    rng.choice([*_PRODUCT_IDS[:20], 500, 501, *[1] * 12])
                ]
            ],
        ),
        "deliveries": _add_duplicates(
            rng, [_make_delivery(rng, delivery_id) for delivery_id in range(260)]
        ),
    }
