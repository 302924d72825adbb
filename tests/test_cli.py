"""End-to-end CLI tests of the warehouse lifecycle, using synthetic feed files."""

import io
import re
from pathlib import Path

from quotemill import cli
from quotemill.queries.catalog import QUERIES
from quotemill.sources.database import configured_database
from tests.building import make_quote_file, encode_tsv, write_files


def _write_feed_files(folder, day: int, *tickers: str) -> None:
    quotes = [(f"1rP{ticker}", ticker, str(day), 1) for ticker in tickers]
    listing_rows = [
        [ticker, f"X{ticker}", ticker, str(day), "9", "1", "5"] for ticker in tickers
    ]
    header = "Name ISIN Symbol Open High Low Volume".split()
    write_files(
        folder / "snapshots",
        {f"top 2024-05-0{day} 09:00:00.5.bz2": make_quote_file(quotes)},
    )
    write_files(
        folder / "listings",
        {f"Exchange_Equities_2024-05-0{day}.csv": encode_tsv(header, *listing_rows)},
    )


def test_load_update_watch_reload_query_and_export(
    spark, tmp_path, capsys, monkeypatch
):
    def run_cli(*args, expected_status: int = 0) -> list[list[str]]:
        assert (
            cli.run(spark, cli.build_parser().parse_args(map(str, args)))
            == expected_status
        )
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()[1:]]

    warehouse = tmp_path / "warehouse"
    feed_dirs = (tmp_path / "snapshots", tmp_path / "listings")
    range_args = warehouse, "2024-05-01", "2024-05-31"
    run_cli("sql", warehouse, "SELECT 1", expected_status=1)
    _write_feed_files(tmp_path, 1, "MMM")
    _write_feed_files(tmp_path, 2, "MMM")
    run_cli("load", warehouse, *feed_dirs)
    run_cli("load", warehouse, *feed_dirs, expected_status=1)
    _write_feed_files(tmp_path, 3, "MMM", "AAA")
    run_cli(
        "update",
        warehouse,
        *feed_dirs,
        "--listings-since",
        "2024-05-02",
        "--quotes-since",
        "2000-01-01",
    )
    _write_feed_files(tmp_path, 4, "MMM", "AAA")
    run_cli("watch", warehouse, feed_dirs[0])
    run_cli(
        "reload",
        warehouse,
        "2024-05-02",
        "2024-05-04",
        feed_dirs[0],
        "--feed",
        "snapshots",
    )
    run_cli("tidy", *range_args)

    count_sql = """SELECT id, name, count(*) FROM stocks JOIN companies ON id = cid
                WHERE date > :day GROUP BY ALL ORDER BY id"""
    assert run_cli("sql", warehouse, count_sql, "--bind", "day=2024-05-01") == [
        ["0", "MMM", "4"],
        ["1", "AAA", "2"],
    ]
    run_cli("sql", warehouse, "SELECT nothing", expected_status=1)
    assert [point[3] for point in run_cli("chart", *range_args, 0, "--bands")] == [
        "2.0",
        "3.0",
    ]
    assert run_cli("summary", *range_args, 0)[0] == [
        "2024-05-01",
        "0",
        "1.00",
        "9.00",
        "1.00",
        "2.00",
        "5.00",
        "8.00",
    ]
    assert [cell[2] for cell in run_cli("compare", *range_args, 0, 1)] == [
        "4",
        "2",
        "2",
        "2",
    ]
    assert run_cli("compare", *range_args, 0, 1, "--prices")[-1] == [
        "2024-05-04 09:00:00.500000",
        "4.0",
        "4.0",
    ]
    assert len(run_cli("query", "bars_from_ticks", warehouse)) == 6
    assert {row_count for _, row_count in run_cli("audit", warehouse)} == {"0"}
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("SELECT nothing\n\nSELECT count(*) FROM stocks;\n")
    )
    assert run_cli("sql", warehouse, "--start", "2024-05-04") == [["2"]]
    run_cli(
        "correct", warehouse, "stocks", "cid = :cid", "value=-value", "--bind", "cid=1"
    )
    run_cli("delete", warehouse, "stocks", "value > 0")
    assert run_cli("sql", warehouse, "SELECT sum(value) FROM stocks") == [["-7.0"]]
    run_cli("export", warehouse, configured_database(spark).url)


def test_named_query_writes_to_output_directory(spark, awkward_dir, tmp_path):
    args = cli.build_parser().parse_args(
        ["query", "company_directory", awkward_dir, "--output", str(tmp_path / "out")]
    )
    assert cli.run(spark, args) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 11


def test_docs_match_query_catalog():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", page, re.MULTILINE) == list(QUERIES)
