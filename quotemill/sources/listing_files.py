"""Decode the exchange's daily listings: tab-separated text or spreadsheets, with the date in the file name."""

import csv
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from quotemill.functions.times import parse_file_date
from quotemill.schemas import TEXT, schema
from quotemill.sources.decoding import DecodedFeed, decode_files
from quotemill.sources.workbooks import first_sheet_rows

FEED = "listings"

# File name prefix of equity listings; other listing types arrive in the same directory.
FILE_PREFIX = "Exchange_Equities_"

# Maps each listing column to its known header aliases, in priority order.
HEADERS = {
    "name": ("company", "company_name", "name"),
    "isin": ("isin",),
    "ticker": ("ticker", "symbol"),
    "market": ("market",),
    "currency": ("currency", "trading_currency"),
    "open": ("open", "open_price"),
    "high": ("high", "high_price"),
    "low": ("low", "low_price"),
    "price": ("price", "closing_price", "last_price", "last"),
    "last_trade_time": ("last_trade_time", "last_trade_mic_time", "last_date/time"),
    "volume": ("volume",),
    "turnover": ("turnover",),
    "closing_price_datetime": ("closing_price_datetime",),
}

_KNOWN_HEADERS = [header for headers in HEADERS.values() for header in headers]


def decode_listings(files: DataFrame, file_prefix: str = FILE_PREFIX) -> DecodedFeed:
    """Decode listing files into a common schema of string columns.

    Each file is parsed using its own header, since Spark's CSV reader would match columns across
    files by position. A file is rejected as *unsupported* unless it is named ``<file_prefix>*.csv`` or
    ``.xlsx``, as *undated* if its name has no valid date, and as *unreadable* if it is empty or corrupt.
    """
    file_name = substring_index("path", "/", -1)
    supported = file_name.startswith(file_prefix) & file_name.rlike(
        r"(?i)\.(csv|xlsx)\z"
    )
    data_schema = schema(**dict.fromkeys(_KNOWN_HEADERS, TEXT))
    records = decode_files(
        files, _read_listing, data_schema, parse_file_date("path"), supported
    )
    return DecodedFeed(FEED, _coalesce_header_aliases(records))


def _coalesce_header_aliases(rows: DataFrame) -> DataFrame:
    passthrough_columns = (
        column for column in rows.columns if column not in _KNOWN_HEADERS
    )
    coalesce_exprs = (
        f"coalesce({', '.join(f'`{alias}`' for alias in aliases)}) AS {column}"
        for column, aliases in HEADERS.items()
    )
    return rows.selectExpr(*passthrough_columns, *coalesce_exprs)


def _header_indices(header: list[str]) -> dict[str, int]:
    """Map each normalized header name to the index of its first occurrence."""
    indices: dict[str, int] = {}
    for index, name in enumerate(header):
        indices.setdefault(name.strip().lower().replace(" ", "_"), index)
    return indices


def _read_listing(path: str, content: bytes) -> dict:
    if not content:
        raise ValueError("the file is empty")
    records = (
        first_sheet_rows(content)
        if path.lower().endswith(".xlsx")
        else _tab_separated_rows(content)
    )
    indices = _header_indices(next(records, []))
    rows = list(records)

    def extract_column(index: int) -> list[str | None]:
        return [(row[index] or None) if index < len(row) else None for row in rows]

    known_columns = {
        header: extract_column(indices[header])
        for header in _KNOWN_HEADERS
        if header in indices
    }
    # If no header is recognized, preserve the row count by returning all-null rows.
    return known_columns or {"isin": [None] * len(rows)}


def _tab_separated_rows(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    reader = csv.reader(
        io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter="\t"
    )
    num_columns = 0
    for record in reader:
        if len(record) < 2 and not "".join(record).strip():
            continue
        num_columns = num_columns or len(record)
        if len(record) > num_columns:
            raise ValueError(
                f"line {reader.line_num} has {len(record)} fields, the header {num_columns}"
            )
        yield record
