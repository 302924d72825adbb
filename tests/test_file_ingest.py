"""Tests for snapshot and listing file ingestion. All files written here are synthetic; some are deliberately corrupt."""

import io
import os
import pickle
import re
from collections import deque
from datetime import datetime
from uuid import uuid4
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

from quotemill.operators.feeds import feed_inventory, slice_files, number_files
from quotemill.queries import loading
from quotemill.sources.deliveries import pack_delivery, read_delivery
from quotemill.sources.listing_files import decode_listings
from quotemill.sources.snapshot_files import decode_snapshots
from tests.building import (
    at,
    make_quote_file,
    records,
    encode_tsv,
    collect_sorted_tuples,
    workbook,
    write_files,
)

TIMESTAMP = "2024-03-10 02:30:00.25"
QUOTE = ("4qPAAA", "ALPHA", "1.5", 3)


def _get_reject_reasons(decoded) -> dict[str, str]:
    rejects = decoded.rejects.collect()
    assert all(reject.detail for reject in rejects)
    return {reject.path.rsplit("/", 1)[1]: reject.reason for reject in rejects}


def test_quote_files_round_trip_from_nested_directories(spark, tmp_path):
    quotes = [QUOTE, QUOTE, ("", "nan", "", None), (None, "É" * 600, None, 0)]
    files = {
        f"a b/+%20/top {TIMESTAMP}{extension}": make_quote_file(quotes, extension)
        for extension in (".bz2", ".gz", ".pkl", "")
    }
    decoded = decode_snapshots(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    )
    assert collect_sorted_tuples(decoded.rows) == collect_sorted_tuples(
        (f"feed/{path}", at(TIMESTAMP), *quote) for path in files for quote in quotes
    )
    assert _get_reject_reasons(decoded) == {}


def test_numeric_prices_become_decimal_strings_and_extra_columns_are_ignored(
    spark, tmp_path
):
    quotes_pdf = pd.DataFrame(
        {
            "seen": pd.date_range("2024-01-01", periods=5, tz="UTC"),
            "volume": pd.array([1, 2, 3, 4, None], "Int64"),
            "last": [12.0, 0.50, 1e-5, 1e21, float("nan")],
            "name": pd.Categorical(["A"] * 5),
            "symbol": pd.array(["S"] * 4 + [None], "string"),
        }
    )
    folder = write_files(
        tmp_path / "feed", {f"top {TIMESTAMP}": pickle.dumps(quotes_pdf)}
    )
    assert collect_sorted_tuples(
        decode_snapshots(read_delivery(spark, folder)).rows.select(
            "volume", "symbol", "last"
        )
    ) == [
        (1, "S", "12"),
        (2, "S", "0.5"),
        (3, "S", "0.00001"),
        (4, "S", "1" + "0" * 21),
        (None, None, None),
    ]


def test_decodes_dataframes_with_extension_dtypes_across_pickle_protocols(
    spark, tmp_path
):
    quotes_pdf = pd.DataFrame(
        [QUOTE] * 2, columns=["symbol", "name", "last", "volume"]
    ).assign(
        small=pd.array([1, None], "UInt8"),
        month=pd.period_range("2024-01", periods=2, freq="M"),
        band=pd.interval_range(0, 2),
        sparse=pd.arrays.SparseArray([0, 1]),
        text=pd.array(["a", None], "string[pyarrow]"),
        mixed=[pd.Timedelta(1), pd.Timestamp("2024-01-01", tz="Europe/Paris")],
    )
    quotes_pdf.index = pd.date_range("2024-01-01", periods=2)
    files = {
        f"{protocol} {TIMESTAMP}": pickle.dumps(quotes_pdf, protocol)
        for protocol in (2, 3, 4, 5)
    }
    decoded = decode_snapshots(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    )
    assert collect_sorted_tuples(decoded.rejects) == []
    assert collect_sorted_tuples(decoded.rows.drop("path", "date")) == [QUOTE] * 8


def test_unpickling_blocks_unsafe_globals_from_allowed_packages(spark, tmp_path):
    unsafe_globals = [
        ("builtins", "eval"),
        ("pandas", "read_pickle"),
        ("numpy", "memmap"),
        ("numpy.f2py.__main__", "dtype"),
    ]
    files = {
        f"{name} {TIMESTAMP}": f"c{module}\n{name}\n.".encode()
        for module, name in unsafe_globals
    }
    rejects = decode_snapshots(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    ).rejects.collect()
    assert [reject.detail.endswith("is not part of a frame") for reject in rejects] == [
        True
    ] * len(unsafe_globals)


def test_invalid_quote_files_are_rejected_without_affecting_valid_files(
    spark, tmp_path, caplog
):
    class MaliciousPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "sprung"),)

    valid_content = make_quote_file([QUOTE])
    undated = {
        "a 2024-05-02 09:00:00.bz2": valid_content,
        "b 2024-15-02 09:00:00.1.bz2": b"",
    }
    unreadable = {
        f"cut {TIMESTAMP}.bz2": valid_content[:-20],
        f"empty {TIMESTAMP}.bz2": b"",
        f"misnamed {TIMESTAMP}.gz": valid_content,
        f"list {TIMESTAMP}": pickle.dumps([1]),
        f"narrow {TIMESTAMP}": pickle.dumps(
            pd.DataFrame({"symbol": ["A"], "name": ["A"], "last": ["1"]})
        ),
        f"surrogate {TIMESTAMP}.bz2": make_quote_file([("A", "\ud800", "1", 1)]),
        f"trap {TIMESTAMP}": pickle.dumps(MaliciousPayload()),
    }
    files = {
        f"good {TIMESTAMP}.bz2": valid_content,
        f"no rows {TIMESTAMP}.bz2": make_quote_file([]),
        **undated,
        **unreadable,
    }
    decoded = decode_snapshots(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    ).staged()
    assert _get_reject_reasons(decoded) == dict.fromkeys(
        undated, "undated"
    ) | dict.fromkeys(unreadable, "unreadable")
    assert (decoded.rows.count(), decoded.readable_paths.count()) == (1, 2)
    assert "skipped 9 of 11 files" in caplog.text
    assert not (tmp_path / "sprung").exists()


def test_listing_headers_are_resolved_per_file(spark, tmp_path):
    header_aliases = [
        " Company Name ",
        "Company",
        "isin",
        "Last Date/Time",
        "Open Price",
        "OPEN",
        "Open",
        "Time Zone",
    ]
    sheet = [
        ["Open Price", "Name", "ISIN", "Symbol"],
        [],
        [260, "SHEET & CO", None, "NA"],
        [1.25, None, "X5", None],
    ]
    files = {
        "Exchange_Equities_2024-05-01.csv": encode_tsv(
            ["Name", "ISIN", "Symbol", "Open"], ["Banner"], [], ["A", "X1", "NA", "-"]
        ),
        "Exchange_Equities_2024-05-02.CSV": '﻿Open\tSymbol\tName\r\n\r\n2\t\t"B\t""b""\nB"\r\n'.encode(),
        "Exchange_Equities_2024-05-03.csv": encode_tsv(
            header_aliases,
            ["long", "short", "X3", "17:30", "1", "2", "3", "CET"],
            ["long", "", "X4", "", "1", "", "3", ""],
        ),
        "Exchange_Equities_2024-05-04.xlsx": workbook(*sheet),
        "Exchange_Equities_2024-05-05.XLSX": workbook(*sheet, inline=True),
    }
    listings_df = decode_listings(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    ).rows
    assert collect_sorted_tuples(
        listings_df.selectExpr(
            "day(date)", "name", "isin", "ticker", "open", "last_trade_time"
        )
    ) == [
        (1, "A", "X1", "NA", "-", None),
        (1, "Banner", None, None, None, None),
        (2, 'B\t"b"\nB', None, None, "2", None),
        (3, "long", "X4", None, "1", None),
        (3, "short", "X3", None, "2", "17:30"),
        (4, "SHEET & CO", None, "NA", "260", None),
        (4, None, "X5", None, "1.25", None),
        (5, "SHEET & CO", None, "NA", "260", None),
        (5, None, "X5", None, "1.25", None),
    ]


def test_invalid_listing_files_are_rejected_with_first_matching_reason(spark, tmp_path):
    valid_content = encode_tsv(["Name", "ISIN"], ["A", "X1"])
    reject_cases = {
        "Exchange_Warrants_2024-05-01.csv": ("unsupported", valid_content),
        "exchange_equities_2024-05-01.csv": ("unsupported", valid_content),
        "Exchange_Equities_undated.txt": ("unsupported", b""),
        "Exchange_Equities_20240501.csv": ("undated", b""),
        "Exchange_Equities_2024-02-30.csv": ("undated", valid_content),
        "Exchange_Equities_2024-05-01_empty.csv": ("unreadable", b""),
        "Exchange_Equities_2024-05-01_wide.csv": (
            "unreadable",
            valid_content.decode().encode("utf-16"),
        ),
        "Exchange_Equities_2024-05-01_ragged.csv": (
            "unreadable",
            valid_content + b"B\tX2\textra\n",
        ),
        "Exchange_Equities_2024-05-01_cut.xlsx": (
            "unreadable",
            workbook(["Name"], ["A"])[:-30],
        ),
    }
    files = {name: content for name, (_, content) in reject_cases.items()}
    files |= {
        "Exchange_Equities_2024-05-01.csv": b"Name\tISIN\n",
        "Exchange_Equities_2024-05-01.xlsx": workbook(),
    }
    decoded = decode_listings(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    ).staged()
    assert _get_reject_reasons(decoded) == {
        name: reason for name, (reason, _) in reject_cases.items()
    }
    assert decoded.rows.isEmpty()


def test_reads_hidden_and_deeply_nested_files(spark, tmp_path):
    names = [
        f"{prefix}x {TIMESTAMP}" for prefix in ("", "_", ".", "_late/", ".a/b/c/d/_e/")
    ]
    files_df = read_delivery(
        spark,
        write_files(
            tmp_path / "_feed", dict.fromkeys(names, make_quote_file([QUOTE], ""))
        ),
    )
    assert collect_sorted_tuples(
        decode_snapshots(files_df).rows.select("path")
    ) == collect_sorted_tuples((f"_feed/{name}",) for name in names)
    assert (
        "LocalRelation" not in files_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_untrusted_objects_are_tolerated_only_in_extra_columns_and_never_executed(
    spark, tmp_path
):
    class MaliciousPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "sprung"),)

    zone = ZoneInfo("Europe/Paris")
    untrusted_objects = [
        uuid4(),
        MaliciousPayload(),
        deque([1]),
        datetime(2024, 1, 1, tzinfo=zone),
        pd.Timestamp("2024-01-01", tz=zone),
    ]
    quotes_pdf = pd.DataFrame([QUOTE] * 5, columns=["symbol", "name", "last", "volume"])
    dataframes = {
        "extra": quotes_pdf.assign(
            other=untrusted_objects,
            seen=pd.date_range("2024-01-01", periods=5, tz=zone),
        ),
        "name": quotes_pdf.assign(name=untrusted_objects),
        "volume": quotes_pdf.assign(volume=untrusted_objects),
    }
    files = {
        f"{name} {TIMESTAMP}": pickle.dumps(pdf) for name, pdf in dataframes.items()
    }
    decoded = decode_snapshots(
        read_delivery(spark, write_files(tmp_path / "feed", files))
    ).staged()
    assert _get_reject_reasons(decoded) == {
        f"{name} {TIMESTAMP}": "unreadable" for name in ("name", "volume")
    }
    assert collect_sorted_tuples(decoded.rows.drop("path", "date")) == [QUOTE] * 5
    assert not (tmp_path / "sprung").exists()


def test_feed_inventory_does_not_open_files(spark, tmp_path):
    files_df = read_delivery(
        spark, write_files(tmp_path / "feed", {"gone": b"12", "_empty": b""})
    )
    (tmp_path / "feed" / "gone").unlink()
    inventory_df = feed_inventory(files_df.where("size = 0"), files_df).where(
        "is_total AND first_modified IS NOT NULL"
    )
    assert collect_sorted_tuples(
        inventory_df.select("files", "bytes", "empty_files")
    ) == [(1, 0, 1), (2, 2, 1)]


def test_empty_directory_returns_empty_dataframe_with_listings_schema(
    spark, tmp_path, sample_dir
):
    listings_df = decode_listings(read_delivery(spark, str(tmp_path))).rows
    assert listings_df.isEmpty()
    assert (
        listings_df.dtypes
        == spark.read.parquet(f"{sample_dir}/listings.parquet").dtypes
    )


def test_packed_delivery_matches_source_directory(spark, tmp_path):
    folder = write_files(tmp_path / "feed", {"a/1": b"12", "a/2": b"", "b/3": b"345"})
    pack_delivery(spark, folder, str(tmp_path / "feed.parquet"))
    source_df = read_delivery(spark, folder)
    packed_df = read_delivery(spark, str(tmp_path / "feed.parquet"))
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(source_df)
    inventory_df = (
        feed_inventory(source_df, packed_df)
        .where("feed = 'snapshots'")
        .select("folder", "files", "bytes", "empty_files")
    )
    assert collect_sorted_tuples(inventory_df) == [
        ("*", 3, 5, 1),
        ("feed/a", 2, 2, 1),
        ("feed/b", 1, 3, 0),
    ]
    assert collect_sorted_tuples(
        slice_files(number_files(packed_df.select("path")), 1, 5)
    ) == [("feed/a/2", 1), ("feed/b/3", 2)]


def test_decoded_sample_quote_files_match_pandas(spark, sample_dir):
    expected = []
    for file in records(sample_dir, "snapshot_files"):
        compression = {"bz2": "bz2", "gz": "gzip"}.get(file["path"].rsplit(".", 1)[1])
        try:
            timestamp = at(re.search(r" (\S+ [\d:]+\.\d+)", file["path"])[1])
            quotes_pdf = pd.read_pickle(io.BytesIO(file["content"]), compression)[
                ["symbol", "name", "last", "volume"]
            ]
        except (TypeError, ValueError, EOFError, KeyError):
            continue
        for symbol, name, last, volume in (
            quotes_pdf.astype(object)
            .where(quotes_pdf.notna(), None)
            .itertuples(index=False)
        ):
            price_text = (
                f"{last:.10f}".rstrip("0").rstrip(".")
                if isinstance(last, float)
                else last
            )
            expected.append((file["path"], timestamp, symbol, name, price_text, volume))
    assert collect_sorted_tuples(
        loading.ingest_snapshot_files(spark, sample_dir)
    ) == collect_sorted_tuples(expected)


def test_sample_listing_files_are_either_read_or_quarantined(spark, sample_dir):
    listings_pdf = loading.ingest_listing_files(spark, sample_dir).toPandas()
    rejected_paths = {
        row.path
        for row in loading.ingest_rejects(spark, sample_dir)
        .where("feed = 'listings'")
        .collect()
    }
    files = {
        file["path"]: file["content"] for file in records(sample_dir, "listing_files")
    }
    assert rejected_paths == set(files) - set(listings_pdf.path)
    for path, actual_pdf in listings_pdf[
        listings_pdf.path.str.lower().str.endswith(".csv")
    ].groupby("path"):
        expected_pdf = pd.read_csv(
            io.BytesIO(files[path]), sep="\t", dtype=str, keep_default_na=False
        )
        expected_pdf = expected_pdf.rename(
            columns=lambda header: header.strip().lower()
        )
        for column in ("isin", "open", "high", "low", "volume"):
            assert sorted(actual_pdf[column].fillna("")) == sorted(
                expected_pdf[column].fillna("")
            )


def test_pack_delivery_requires_parquet_suffix(spark, tmp_path):
    with pytest.raises(ValueError, match="parquet"):
        pack_delivery(spark, str(tmp_path), str(tmp_path / "pack"))


@pytest.mark.parametrize(
    "wanted",
    ["path = 'feed/new'", "modified > TIMESTAMP_NTZ '2000-01-01' AND path LIKE '%w'"],
)
def test_filtered_out_files_are_never_opened(spark, tmp_path, wanted):
    folder = write_files(tmp_path / "feed", {"old": b"1", "grew": b"2", "new": b"3"})
    os.utime(tmp_path / "feed" / "grew", (0, 0))
    files_df = read_delivery(spark, folder)
    # Delete the excluded files after listing so that any attempt to open them fails.
    for name in ("old", "grew"):
        (tmp_path / "feed" / name).unlink()
    assert collect_sorted_tuples(files_df.where(wanted).select("path", "content")) == [
        ("feed/new", b"3")
    ]


def test_listing_without_recognized_headers_preserves_row_count(spark, tmp_path):
    folder = write_files(
        tmp_path / "feed",
        {"Exchange_Equities_2024-05-01.csv": encode_tsv(["Note"], ["a"], ["b"])},
    )
    assert (
        collect_sorted_tuples(
            decode_listings(read_delivery(spark, folder)).rows.select("name", "isin")
        )
        == [(None, None)] * 2
    )
