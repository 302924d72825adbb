"""Default market reference data, used to seed a new warehouse unless the caller provides a table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas

# id, name, alias, quote feed symbol prefix, external exchange code, venue name in listings
DEFAULT_MARKETS = (
    (1, "New York", "nyse", "", "NYSE", ""),
    (2, "London Stock Exchange", "lse", "1u*.L", "LSE", ""),
    (3, "Bourse de Milan", "milano", "1g", "", ""),
    (4, "Mercados Espanoles", "mercados", "FF55-", "", ""),
    (5, "Amsterdam", "amsterdam", "1rA", "", "Amsterdam"),
    (6, "Paris", "paris", "1rP", "ENXTPA", "Paris"),
    (7, "Deutsche Borse", "xetra", "1z", "", ""),
    (8, "Bruxelle", "bruxelle", "FF11_", "", "Brussels"),
    (9, "Australie", "asx", "", "ASX", ""),
    (100, "International", "int", "", "", ""),
)


def default_markets(spark: SparkSession) -> DataFrame:
    """Return `DEFAULT_MARKETS` as a DataFrame with the markets schema."""
    rows = [
        dict(zip(schemas.MARKETS.names, market, strict=True))
        for market in DEFAULT_MARKETS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.MARKETS)
