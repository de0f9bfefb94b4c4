"""Helpers for building synthetic test data."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.schemas import VIEW
from cartlake.session import create_small_dataframe


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    return create_small_dataframe(
        spark, list(rows), schema if isinstance(schema, str) else schema.toDDL()
    )


def parse_naive_utc(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching collected results."""
    return datetime.fromisoformat(text)


def parse_utc(text: str | None) -> datetime | None:
    """Parse a UTC timestamp as a timezone-aware datetime for an input row."""
    return text and parse_naive_utc(text).replace(tzinfo=timezone.utc)


def quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def payload(**fields: Any) -> str:
    """Build a CSV-quoted JSON payload, as stored in Bronze."""
    return quote_csv_field(json.dumps(fields, ensure_ascii=False))


def make_raw_event(
    event_id: str | None,
    time: str | None = "2025-01-10 12:00:00",
    *,
    user: str | None = "ana",
    kind: str | None = VIEW,
    text: str | None = payload(product_id="tv"),
    landed: str = "2025-01-10 23:00:00",
) -> tuple:
    return event_id, user, kind, time, text, parse_utc(landed)


def make_product(
    product_id: str | None,
    price: str | None,
    category: str | None = "Casa",
    name: str | None = "x",
) -> tuple:
    return product_id, name, category, price and Decimal(price)


def update(
    update_id: int,
    batch_no: int,
    updated_at: str | None,
    product: tuple,
    brand: str | None = None,
) -> tuple:
    return update_id, batch_no, parse_utc(updated_at), *product, brand


def number_lines(file_name: str, lines: Iterable[str]) -> list[tuple]:
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a landing file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path.parent)
