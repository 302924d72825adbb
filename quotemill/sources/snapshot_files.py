"""Decode the intraday quote feed: one pickled pandas DataFrame per snapshot, with the timestamp in the file name."""

import bz2
import gzip
import io
import pickle
from contextlib import suppress
from datetime import date, time, timedelta, tzinfo
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.api.extensions import ExtensionArray, ExtensionDtype
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotemill.functions.times import parse_file_timestamp
from quotemill.schemas import NUMBER, TEXT, schema
from quotemill.sources.decoding import DecodedFeed, decode_files

FEED = "snapshots"

_COLUMNS = schema(symbol=TEXT, name=TEXT, last=TEXT, volume=NUMBER)

# Unpickling can execute arbitrary code. Allow only these globals, by package, and those packages' `_DATA_CLASSES`.
_ALLOWED_PICKLE_GLOBALS = {
    "pandas": """
        BlockManager SingleBlockManager new_block _unpickle_block __pyx_unpickle_NDArrayBacked
        __pyx_unpickle_IntervalMixin _new_Index _new_DatetimeIndex _new_IntervalIndex _new_PeriodIndex
        IntIndex BlockIndex NA _nat_unpickle __nat_unpickle _unpickle_timestamp _timedelta_unpickle
    """.split(),
    "numpy": ["ndarray", "scalar", "_reconstruct", "_frombuffer"],
    "pyarrow": ["_restore_array", "py_buffer", "type_for_alias", "chunked_array"],
    "builtins": [],
    "__builtin__": [],
    "collections": [],
    "datetime": [],
    "decimal": [],
    "pytz": ["_p", "_UTC", "FixedOffset"],
    "_codecs": ["encode"],
}

# Data-only classes that may be unpickled, along with their subclasses.
_DATA_CLASSES = (
    (
        pd.DataFrame,
        pd.Series,
        pd.Index,
        ExtensionArray,
        ExtensionDtype,
        pd.offsets.BaseOffset,
        pd.Period,
        pd.Interval,
    ),
    (np.dtype, np.generic, date, time, timedelta, tzinfo, Decimal),
    (slice, range, bytes, bytearray, set, frozenset, dict, complex),
)


def decode_snapshots(files: DataFrame) -> DecodedFeed:
    """Decode quote files into rows of ``path``, ``date``, ``symbol``, ``name``, ``last`` and ``volume``.

    Compression is inferred from the extension (``.bz2``, ``.gz``, otherwise none). A file is rejected as *undated*
    if its name has no valid timestamp, and as *unreadable* if it is not a DataFrame with the four quote columns.
    Other columns are ignored and may contain anything.
    """
    return DecodedFeed(
        FEED,
        decode_files(
            files, _read_quotes, _COLUMNS, parse_file_timestamp("path"), lit(True)
        ),
    )


class _Foreign(tzinfo):
    """No-op stub for a pickled class or function that is not on the allowlist. Accepts any arguments.

    Subclasses `tzinfo` because timezone-aware timestamps can only be unpickled with a `tzinfo` instance.
    """

    origin = ""

    def __init__(self, *args: object, **kwargs: object):
        pass

    def __call__(self, *args: object, **kwargs: object) -> "_Foreign":
        return self

    def utcoffset(self, dt: object) -> timedelta:
        return timedelta()

    dst = utcoffset
    __setstate__ = __setitem__ = append = extend = add = __call__


class _FrameUnpickler(pickle.Unpickler):
    """Restricted unpickler that loads allowlisted DataFrame components and replaces the rest with `_Foreign` stubs."""

    def find_class(self, module: str, name: str) -> object:
        if module == "pandas.core.indexes.numeric":
            # Files written before pandas 2 reference numeric index classes that have since been merged into `Index`.
            return pd.Index
        package = module.partition(".")[0]
        # Importing a package's `__main__` would run its CLI.
        if package in _ALLOWED_PICKLE_GLOBALS and not module.endswith("__main__"):
            with suppress(ImportError, AttributeError):
                resolved = super().find_class(module, name)
                if name in _ALLOWED_PICKLE_GLOBALS[package] or (
                    isinstance(resolved, type) and issubclass(resolved, _DATA_CLASSES)
                ):
                    return resolved
        return type("Foreign", (_Foreign,), {"origin": f"{module}.{name}"})


def _reject_disallowed_object(value: object) -> None:
    if issubclass(value if isinstance(value, type) else type(value), _Foreign):
        raise pickle.UnpicklingError(f"{value.origin} is not part of a frame")


def _read_quotes(path: str, content: bytes) -> dict:
    if path.endswith(".bz2"):
        content = bz2.decompress(content)
    elif path.endswith(".gz"):
        content = gzip.decompress(content)
    pdf = _FrameUnpickler(io.BytesIO(content)).load()
    _reject_disallowed_object(pdf)
    if not isinstance(pdf, pd.DataFrame):
        raise TypeError(f"expected a frame, found {type(pdf).__name__}")
    if missing_columns := [name for name in _COLUMNS.names if name not in pdf.columns]:
        raise ValueError(f"the frame has no column {', '.join(missing_columns)}")
    columns = {
        name: [_as_text(value) for value in pdf[name].array]
        for name in ("symbol", "name", "last")
    }
    for value in pdf["volume"].array if pdf["volume"].dtype == object else ():
        _reject_disallowed_object(value)
    volume = pd.to_numeric(pdf["volume"], errors="coerce").to_numpy(
        float, na_value=np.nan
    )
    return columns | {"volume": pa.array(volume, from_pandas=True)}


def _as_text(value: object) -> str | None:
    if isinstance(value, str):
        return value
    _reject_disallowed_object(value)
    if pd.isna(value):
        return None
    if isinstance(value, float | np.floating):
        # Avoid scientific notation: downstream parsing takes the first number, so '1e-05' would be read as 1.
        return np.format_float_positional(value, trim="-")
    return str(value)
