"""Extend the sample tables with synthetic rows that cover valid edge cases."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DAYS = range(1, 1942)
SPECIAL_CHARS_STORE = "Zürich 1/b=%2F"
UNPRICED_STORE = "TX_9"
NEW_STORE = "WI_9"
STATE_BY_STORE = {
    "CA_1": "CA",
    SPECIAL_CHARS_STORE: "CA",
    "NV_1": "dry",
    UNPRICED_STORE: "TX",
    NEW_STORE: "WI",
}


def _make_series() -> list[tuple[str, str, int | None, list]]:
    """Return a (store, item, release week, daily sales) tuple for each edge-case series."""
    rng = np.random.default_rng(5)

    def sample_sales(overrides: dict | None = None) -> list:
        counts = rng.poisson(3, len(DAYS)).tolist()
        return [
            (overrides or {}).get(day, count)
            for day, count in zip(DAYS, counts, strict=True)
        ]

    return [
        ("CA_1", "unreported", 11101, [None] * len(DAYS)),
        ("CA_1", "constant", 11050, [7] * len(DAYS)),
        ("CA_1", "never sold", 11401, [0] * len(DAYS)),
        ("CA_1", "last day only", 11501, [0] * (len(DAYS) - 1) + [4]),
        (
            "CA_1",
            "gaps",
            11201,
            sample_sales(dict.fromkeys([1, 400, 900, 901, 1560, 1800, 1941])),
        ),
        (
            "CA_1",
            "bulk",
            11101,
            sample_sales({252: 2_000_000_000, 253: 2_000_000_000, 500: 40_000}),
        ),
        ("CA_1", "all", 11399, sample_sales()),
        ("CA_1", "", 11505, sample_sales()),
        ("CA_1", "\U0001f9c0", 11619, sample_sales()),
        ("CA_1", "～", 11615, sample_sales()),
        ("CA_1", "too late", 11650, sample_sales()),
        (SPECIAL_CHARS_STORE, "bulk", 11101, sample_sales({252: 2_000_000_000})),
        (SPECIAL_CHARS_STORE, ' padded, "quoted" ', 11301, sample_sales()),
        ("NV_1", "gaps", 11101, sample_sales()),
        (UNPRICED_STORE, "constant", None, sample_sales()),
        (NEW_STORE, "constant", 11617, sample_sales()),
    ]


def _sales() -> list[tuple]:
    return [
        (
            f"{item}_{store}_evaluation",
            item,
            f"odd {len(item) // 6}",
            "odd",
            store,
            STATE_BY_STORE[store],
        )
        + tuple(sales)
        for store, item, _, sales in _make_series()
    ]


def _prices(weeks: list[int]) -> list[tuple]:
    rng = np.random.default_rng(6)
    choices_by_item = {"unreported": [None], "constant": [0.1], "never sold": [0.0]}
    prices = []
    for store, item, release_week, _ in _make_series():
        if release_week is not None:
            later_weeks = [
                week for week in weeks if week > release_week and rng.random() < 0.9
            ]
            choices = choices_by_item.get(item, [16.01, 16.02, 16.02, 16.02, 0.0, None])
            prices += [
                (store, item, week, rng.choice(choices))
                for week in [release_week, *later_weeks]
            ]
    return prices + prices[:40] * 3


def _make_postings() -> list[tuple]:
    rows = [
        ("CA_1", "gaps", 1941, 2),
        ("CA_1", "gaps", 1, 5),
        ("CA_1", "gaps", 900, 3),
        ("CA_1", "gaps", 900, -3),
        ("CA_1", "gaps", 1969, -2),
        ("CA_1", "constant", 1900, -9),
        ("CA_1", "unreported", 1950, 1),
        ("CA_1", "", 1950, 0),
        ("CA_1", "\U0001f9c0", 1943, 1),
        ("CA_1", "\U0001f9c0", 1960, 1),
        (SPECIAL_CHARS_STORE, "bulk", 1955, 6),
        (UNPRICED_STORE, "constant", 1955, 6),
        ("CA_1", "GAPS", 1950, 1),
        ("CA_1", None, 1950, 1),
        ("CA_1", "gaps", None, 1),
        ("CA_1", "gaps", 1950, None),
        ("nowhere", "gaps", 1970, 1),
        ("nowhere", "gaps", 0, 1),
        ("", "gaps", 1950, 1),
    ]
    postings = [(i, *row, datetime(2016, 6, 5, 23, 59)) for i, row in enumerate(rows)]
    return postings * 2


def _make_price_changes() -> list[tuple]:
    earlier_ts = datetime(2016, 6, 1)
    later_ts = datetime(2016, 6, 2)
    return [
        (1, "CA_1", "too late", 11650, None, True, later_ts),
        (2, "CA_1", "too late", 11650, 3.0, False, earlier_ts),
        (3, "CA_1", "gaps", 11620, 2.0, False, later_ts),
        (4, "CA_1", "gaps", 11620, 0.1, False, later_ts),
        (5, "CA_1", "gaps", 11619, None, False, earlier_ts),
        (6, "CA_1", "bulk", 11101, 9.0, True, earlier_ts),
        (7, "CA_1", "absent", 11301, None, True, earlier_ts),
        (8, "", "new", 10001, 1.5, False, earlier_ts),
        (9, "", "new", 11620, 1.5, False, earlier_ts),
        (9, "", "new", 11620, 1.5, False, earlier_ts),
    ]


def _make_requests() -> list[tuple]:
    keys = [(store, item) for store, item, _, _ in _make_series()]
    keys += [
        (None, None),
        (None, "gaps"),
        ("CA_1", None),
        ("ca_1", "gaps"),
        ("CA_1", "gaps "),
    ]
    return [(i, *key, datetime(2016, 5, 29, 23, 59)) for i, key in enumerate(keys)] * 2


def _make_forecasts() -> list[tuple]:
    runs = {
        1: (28, 2.5),
        2: (1913, None),
        3: (1850, 1.0),
        4: (1850, 1.0),
        5: (252, -1.0),
    }
    return [
        (run_id, store, item, origin + horizon, horizon, forecast)
        for run_id, (origin, forecast) in runs.items()
        for store, item in [
            ("CA_1", "constant"),
            (SPECIAL_CHARS_STORE, "bulk"),
            ("CA_1", "absent"),
        ]
        for horizon in (2, 2, 3, 28)
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``sample_dir`` to ``output_dir``, appending the edge-case rows."""
    weeks = (
        pq.read_table(sample_dir / "retail_calendar.parquet")["wm_yr_wk"]
        .unique()
        .to_pylist()
    )
    rows_by_table = {
        "sales_wide": _sales(),
        "retail_calendar": [],
        "weekly_prices": _prices(sorted(weeks)),
        "state_weather": [
            ("CA", "d_2500", 1e39, None, -3.0, ' two\nlines, "quoted" \\ '),
            ("TX", "d_2500", 1.0, 0.0, 0.0, ""),
        ],
        "till_postings": _make_postings(),
        "price_changes": _make_price_changes(),
        "forecast_requests": _make_requests(),
        "past_forecasts": _make_forecasts(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
