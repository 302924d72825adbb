"""Explicit schemas for all input and stored tables. Schema inference is never used.

Timestamps are in exchange local time (``timestamp_ntz``), so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DAY = DateType()
FLAG = BooleanType()
INTEGER = LongType()
NUMBER = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

# Sentinel id for a company or market that could not be identified.
UNKNOWN_ID = -1


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw files from either feed, with their arrival times.
DELIVERED_FILES = schema(path=TEXT, modified=TIME, content=BYTES)

# Raw quotes. `symbol` is a market prefix plus a ticker, `last` the unparsed price, and `volume` the cumulative
# number of shares traded that day.
SNAPSHOTS = schema(
    path=TEXT, date=TIME, symbol=TEXT, name=TEXT, last=TEXT, volume=NUMBER
)

# Raw daily listings, with all numeric fields as unparsed strings.
LISTINGS = schema(
    path=TEXT,
    date=TIME,
    name=TEXT,
    isin=TEXT,
    ticker=TEXT,
    market=TEXT,
    currency=TEXT,
    open=TEXT,
    high=TEXT,
    low=TEXT,
    price=TEXT,
    last_trade_time=TEXT,
    volume=TEXT,
    turnover=TEXT,
    closing_price_datetime=TEXT,
)

# `prefix` is the market's quote symbol prefix, `sws` an external exchange code and `venue` its name in listings.
MARKETS = schema(id=INTEGER, name=TEXT, alias=TEXT, prefix=TEXT, sws=TEXT, venue=TEXT)

# `mid` is the market id. `prefix` and `symbol` come from the quotes, `isin` and `ticker` from the listings.
# `pea` indicates whether the share is eligible for an equity savings plan (PEA).
COMPANIES = schema(
    id=INTEGER,
    name=TEXT,
    mid=INTEGER,
    symbol=TEXT,
    isin=TEXT,
    prefix=TEXT,
    ticker=TEXT,
    pea=FLAG,
    sector1=TEXT,
    sector2=TEXT,
    sector3=TEXT,
)

# `cid` is the company id. A company may have multiple ticks per timestamp and multiple bars per day.
TICKS = schema(date=TIME, cid=INTEGER, value=NUMBER, volume=NUMBER)

PRICED_TICKS = schema(cid=INTEGER, date=TIME, value=NUMBER)

# `close` is the share's next listed open, `mean` the midpoint of the daily range and `std` the range's width.
BARS = schema(
    date=TIME,
    cid=INTEGER,
    open=NUMBER,
    close=NUMBER,
    high=NUMBER,
    low=NUMBER,
    volume=NUMBER,
    mean=NUMBER,
    std=NUMBER,
)

# Bars that retain their ISIN, since all unidentified shares have the same company id.
LISTED_BARS = StructType([*schema(isin=TEXT), *BARS])

# Paths of the quote files that have already been loaded.
LEDGER = schema(name=TEXT)

# User chart requests and the companies selected for each.
CHART_REQUESTS = schema(
    request_id=INTEGER, start_date=DAY, end_date=DAY, candles=FLAG, bands=FLAG
)
CHART_PICKS = schema(request_id=INTEGER, cid=INTEGER)

# Deduplication key columns for listings.
KEYED_LISTINGS = StructType(
    [
        field
        for field in LISTINGS
        if field.name not in ("path", "closing_price_datetime")
    ]
)
