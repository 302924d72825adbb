"""A small synthetic dataset covering the edge cases that the schemas allow.

It has skewed companies, names and ISINs, a large group of exact duplicates, one timestamp shared by all
companies, nulls wherever allowed, ties, non-BMP Unicode text, and timestamps in a daylight-saving gap.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.building import at

BIG_ID = 2**40
NAMES = [
    "ALPHA",
    "ALPHA ",
    "Alpha",
    "AL%",
    "AL_A",
    "ALÉ",
    "ALÉ",
    "AL\U0001f600",
    "AL￮",
    "BETA",
    "",
    None,
]
TICKERS = ["AAA", "BBB", "CCC", "AAANV", "NV", "NA", "nv", "", None]
ISINS = ["XX0000000001", "XX0000000002", "XX0000000003", "xx0000000001", "", None]
RAW_PRICES = [
    "12.50",
    "1 234.50(c)",
    "3,25",
    ".0412",
    "+7.10",
    "-2",
    "7.10 €",
    "1e5",
    " 8 ",
    "9\n",
    "-",
    "nan",
    "",
    None,
]

MARKETS = [
    (1, "First", "first", "", "", ""),
    (2, "Starred", "starred", "4w*.W", "", ""),
    (3, "Short", "short", "4s", "", ""),
    (4, "Long", "long", "KK77-", "", ""),
    (5, "Plain", "plain", "4qP", "", "Plain"),
    (6, "Twin", "twin", "4qP", "", ""),
    (9, "Last", "last", "", "", ""),
]


def build_tables() -> dict[str, list]:
    rng = Random(7)
    snapshots = _make_snapshots(rng)
    requests, picks = _make_requests(rng)
    return {
        "snapshot_files": _make_file_rows(
            "snapshots/*/top",
            "snapshots/é\n/top",
            "snapshots/é\n/other",
            "/rooted",
            "loose",
        ),
        "listing_files": _make_file_rows(
            "listings/a.csv", "listings//a.csv", "Listings/a.csv", "*/a.csv"
        ),
        "snapshots": snapshots,
        "listings": _make_listings(rng),
        "markets": MARKETS,
        "companies": _make_companies(rng),
        "stocks": _make_ticks(rng),
        "daystocks": _make_bars(rng),
        "file_done": [(path,) for path in sorted({row[0] for row in snapshots})[::4]]
        + [("snapshots/gone",)],
        "chart_requests": requests,
        "chart_picks": picks,
    }


def _skewed_choice(rng: Random, values: list):
    return values[0] if rng.random() < 0.4 else rng.choice(values)


def _add_duplicates(rng: Random, rows: list, repeated_row: tuple) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + [repeated_row] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _make_file_rows(*paths: str) -> list:
    return [
        (path, at("2024-03-10 02:30") + timedelta(days=size), bytes(size))
        for size, path in enumerate(paths)
    ]


def _make_snapshots(rng: Random) -> list:
    rows = []
    for file_index in range(40):
        elapsed = timedelta(hours=4 * file_index * (1 + file_index // 25))
        timestamp = None if file_index % 13 == 12 else at("2024-03-28 10:00") + elapsed
        for _ in range(10):
            ticker = _skewed_choice(rng, TICKERS)
            symbol = (
                None
                if ticker is None
                else rng.choice(["4qP*", "4qP*", "4s*", "KK77-*", "4w*.W", "*"])
            )
            quote = (
                _skewed_choice(rng, NAMES),
                rng.choice(RAW_PRICES),
                rng.choice([0.0, 5.0, 7.0, 11.0, None]),
            )
            rows.append(
                (
                    f"snapshots/é{file_index}",
                    timestamp,
                    symbol and symbol.replace("*", ticker),
                    *quote,
                )
            )
    return _add_duplicates(
        rng, rows, ("snapshots/é1", at("2024-03-28 14:00"), "4qPAAA", "ALPHA", "1", 1.0)
    )


def _make_listings(rng: Random) -> list:
    def make_listing(day: datetime | None, isin: str | None) -> tuple:
        identifiers = (
            _skewed_choice(rng, NAMES),
            isin,
            _skewed_choice(rng, TICKERS),
            rng.choice(["Plain", None]),
        )
        currency = rng.choice(["EUR", "eur", "EUR ", "EUR\n", "USD", None])
        raw_values = [_skewed_choice(rng, RAW_PRICES) for _ in range(7)]
        return (
            f"listings/{rng.randrange(3)}",
            day,
            *identifiers,
            currency,
            *raw_values,
            rng.choice(["x", None]),
        )

    days = [at("2024-03-25") + timedelta(days=day_offset) for day_offset in range(20)]
    rows = [
        make_listing(rng.choice([*days, None]), _skewed_choice(rng, ISINS))
        for _ in range(250)
    ]
    valid_values = ("4", "5", "3", None, None, "10", None, None)
    rows += [
        ("listings/0", at(day), "HALTED", "XX9", "HHH", None, "EUR", *valid_values)
        for day in ("2023-01-02", "2024-04-02")
    ]
    return _add_duplicates(
        rng,
        rows,
        ("listings/0", days[3], "ALPHA", ISINS[0], "AAA", None, "EUR", *valid_values),
    )


def _make_companies(rng: Random) -> list:
    rows = [(0, "ALPHA", 5, "AAA", ISINS[0], "4qP", "AAA", False, "", "", "")]
    for cid in (1, 2, 3, 4, 6, 7, 8, 20, 21, BIG_ID):
        symbol = rng.choice(TICKERS)
        ticker = rng.choice([*TICKERS, None, None, f"T{cid}"])
        identifiers = (
            symbol,
            rng.choice([ISINS[0], ISINS[1], "", None, None]),
            rng.choice(["4qP", None]),
            ticker,
        )
        rows.append(
            (
                cid,
                rng.choice([*NAMES[:7], None]),
                rng.choice([5, 5, 4, -1, 77]),
                *identifiers,
                cid % 2 == 0,
                "",
                None,
                "é",
            )
        )
    return rows


def _make_ticks(rng: Random) -> list:
    rows, start = [], at("2024-03-08 20:30")
    prices = dict.fromkeys([0, 1, 2, 3, 5, 6, 7, BIG_ID, -1], 50.0)
    for step in range(70):
        shared_delta = rng.gauss(0, 1)
        for offset, cids in enumerate(
            [(0, 1, 2), (0, 3, 5, 6, 7, BIG_ID), (0, -1), (0,), (0,), (0,), (0,)]
        ):
            timestamp = start + timedelta(
                hours=(step // 4) * 6 + step % 4, microseconds=offset * (step // 4)
            )
            for cid in cids:
                prices[cid] += (shared_delta if offset == 1 else 0) + rng.gauss(0, 0.3)
                value = rng.choices(
                    [round(prices[cid], 1), None, 0.0, -3.0, 5000.0],
                    [150, 2, *[cid in (0, 1)] * 3],
                )[0]
                rows.append(
                    (
                        timestamp,
                        cid,
                        value,
                        rng.choice([None, 0.0, *(float(step + n) for n in range(8))]),
                    )
                )
            if offset == 0:
                rows.append((timestamp, 4, 0.1 if step < 30 or step > 40 else 0.3, 1.0))
    rows += [
        (at("2024-03-10"), cid, float(cid % 7), 1.0) for cid in [*prices, 4, 20, 21]
    ]
    rows += [
        (at("2024-02-29 23:59") + timedelta(seconds=7 * n), 0, 42.0, float(n))
        for n in range(40)
    ]
    rows += [
        (timestamp, 8, value, volume)
        for timestamp, cid, value, volume in rows
        if cid == 7
    ]
    rows += [
        (start, 9, None, None),
        (at("2024-03-28 13:59:59.999999"), 1, 7.0, 1.0),
        (at("2024-03-28 14:00"), 1, 8.0, 1.0),
    ]
    rows += [(at("2024-04-07 01:00"), 2, 500.0, 1.0), (at("2024-04-08"), 2, 9.0, 1.0)]
    return _add_duplicates(rng, rows, (at("2024-03-10 02:30"), 0, 48.0, 3.0))


def _make_bars(rng: Random) -> list:
    rows = []
    for cid in (0, 0, 0, 0, 1, 2, 3, 4, 5, BIG_ID, -1):
        price = 20.0
        for day_offset in range(0, 215, 1 if cid == 1 else 3):
            if rng.random() < 0.1 or (cid == 3 and 60 < day_offset < 120):
                continue
            price = 0.125 if cid == 4 else round(price * (1 + rng.gauss(0, 0.02)), 2)
            close = rng.choices(
                [price / (4 if cid == 2 and day_offset > 100 else 1), 0.0, -0.001],
                [60, 1, 1],
            )[0]
            high, low = rng.choice(
                [(price + 35, price - 1)] * 6
                + [(2.675, price), (None, 49.0), (51.0, None)]
            )
            mean, std = (
                (None, None) if None in (high, low) else ((high + low) / 2, high - low)
            )
            timestamp = at("2023-08-31") + timedelta(
                days=day_offset, hours=rng.choice([0] * 9 + [2])
            )
            rows.append(
                (
                    timestamp,
                    cid,
                    price,
                    close,
                    high,
                    low,
                    float(rng.randrange(3)),
                    mean,
                    std,
                )
            )
    rows.append((at("2024-03-31"), 6, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0))
    return _add_duplicates(
        rng, rows, (at("2024-03-09"), 0, 20.0, 21.0, 52.0, 19.0, 1.0, 35.5, 33.0)
    )


def _make_requests(rng: Random) -> tuple[list, list]:
    requests, picks = [], [(999, 1), (999, 2)]
    cid_selections = [
        [0],
        [0],
        [1],
        [4],
        [0, 0],
        [0, 1],
        [1, 3],
        [1, 404],
        [2, 4, 9],
        [*range(8), BIG_ID, -1],
        [],
    ]
    for request_id in range(66):
        start = rng.choice(
            [date(2024, 3, 8)] * 4 + [date(2024, 3, 10), date(2023, 12, 31), None]
        )
        end = rng.choice(
            [date(2024, 3, 12)] * 3
            + [date(2024, 3, 13), date(2024, 3, 10), date(2024, 3, 1), None]
        )
        requests.append(
            (
                request_id,
                start,
                end,
                rng.choice([True, False, None]),
                rng.choice([True, True, False, None]),
            )
        )
        picks += [
            (request_id, cid)
            for cid in cid_selections[request_id % len(cid_selections)]
        ]
    return requests, picks
