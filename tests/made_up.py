"""Builders for small test inputs. All symbols, prices and files here are synthetic."""

import math
import random
import re
import shutil
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

from closecast.settings import MEASURE_COLUMNS, MEASURES, SLOT_COLUMNS

_ID = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_DAY = pa.date32()
_TIMESTAMP = pa.timestamp("us", "UTC")

COLUMNS = {
    "daily_bars": {
        "bar_id": _ID,
        "fetch_id": _ID,
        "symbol": _TEXT,
        "bar_ts": _TIMESTAMP,
        "time_zone": _TEXT,
        **dict.fromkeys(MEASURE_COLUMNS, _REAL),
        "fetched_at": _TIMESTAMP,
    },
    "portfolios": {
        "portfolio_id": _ID,
        **dict.fromkeys(("portfolio_name", *SLOT_COLUMNS), _TEXT),
    },
    "training_requests": {"request_id": _ID, "portfolio_id": _ID, "as_of": _DAY},
    "saved_scalers": {
        "portfolio_id": _ID,
        "feature": _TEXT,
        "n_rows": _ID,
        "mean_value": _REAL,
        "scale_value": _REAL,
    },
    "saved_manifests": {"portfolio_id": _ID, "ordinal": pa.int32(), "feature": _TEXT},
    "saved_models": {
        "portfolio_id": _ID,
        "trained_on": _DAY,
        "features": pa.list_(_TEXT),
        "coefficients": pa.list_(_REAL),
        "intercept": _REAL,
        "train_rows": _ID,
        "total_rows": _ID,
    },
    "staged_files": {
        "file_id": _ID,
        "portfolio_id": _ID,
        "file_kind": _TEXT,
        "staged_at": _TIMESTAMP,
        "csv_text": _TEXT,
    },
}

# Fetch times before and after the default cutoff.
EARLY_FETCH_TIME = datetime(2024, 1, 31, 23, 59, 59, tzinfo=timezone.utc)
LATE_FETCH_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)

INDICES = {
    "^NY": "America/New_York",
    "^TK225": "Asia/Tokyo",
    "^SY": "Australia/Sydney",
    "^IN": "Asia/Kolkata",
}


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[table_name])), path)


def write_tables(input_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name in COLUMNS:
        write_rows(
            input_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(input_dir)


def copy_table(source_dir: str, target_dir: str, table_name: str) -> None:
    shutil.copyfile(
        Path(source_dir, f"{table_name}.parquet"),
        Path(target_dir, f"{table_name}.parquet"),
    )


def make_bar(
    bar_id,
    symbol,
    day,
    close=1.0,
    time_zone="UTC",
    fetched_at=EARLY_FETCH_TIME,
    **measures,
) -> dict:
    """Build a bar timestamped at local midnight. Unspecified measures default to `close`."""
    return {
        "bar_id": bar_id,
        "fetch_id": 0,
        "symbol": symbol,
        "bar_ts": day and datetime.combine(day, time(), ZoneInfo(time_zone)),
        "time_zone": time_zone,
        "fetched_at": fetched_at,
        **dict.fromkeys(MEASURE_COLUMNS, close),
        **measures,
    }


def make_portfolio(
    portfolio_id: int, target_symbol: str, indices=tuple(INDICES)
) -> dict:
    symbols = [indices[0], target_symbol, *indices[1:]]
    return {"portfolio_id": portfolio_id, **dict(zip(SLOT_COLUMNS, symbols))}


def make_staged_file(
    file_id, portfolio_id, csv_text, kind="price", offset_minutes=0
) -> dict:
    staged_at = EARLY_FETCH_TIME + timedelta(minutes=offset_minutes)
    return dict(
        zip(COLUMNS["staged_files"], (file_id, portfolio_id, kind, staged_at, csv_text))
    )


def lag_names(portfolio: dict) -> list[str]:
    symbols = [re.sub("[^A-Za-z_]", "", portfolio[slot]) for slot in SLOT_COLUMNS]
    return [
        f"{m}_{symbol}_L{lag}"
        for symbol in symbols
        for m in MEASURES
        for lag in (1, 2, 3)
    ]


def odd_market() -> dict[str, list[dict]]:
    """Build input tables for about 90 dates and 23 portfolios, most covering one edge case each."""
    rng = random.Random(7)
    portfolios = [
        *(make_portfolio(portfolio_id, "AAA.MX") for portfolio_id in range(1, 15)),
        make_portfolio(15, "ÑB-1"),
        make_portfolio(16, "FLAT"),
        make_portfolio(17, "SHORT"),
        make_portfolio(18, "TINY"),
        make_portfolio(19, "NOBARS"),
        make_portfolio(20, "^NY"),
        make_portfolio(21, "TK40"),
        make_portfolio(22, "HOLLOW"),
        make_portfolio(-23, "600"),
    ]
    requests = [
        (1, 1, date(2024, 2, 20)),
        (2, 1, date(2024, 2, 20)),
        (3, 2, date(2024, 3, 1)),
        (4, 16, date(2024, 3, 1)),
        (5, 17, date(2024, 3, 1)),
        (6, 1, date(2021, 6, 1)),
        (7, 21, date(2024, 3, 1)),
        (8, 999, date(2024, 3, 1)),
    ]
    return {
        "daily_bars": _make_edge_case_bars(rng),
        "portfolios": portfolios,
        "training_requests": [
            dict(zip(COLUMNS["training_requests"], row)) for row in requests
        ],
        **_make_edge_case_artifacts(rng, [*portfolios, make_portfolio(999, "GONE")]),
    }


def _make_edge_case_bars(rng: random.Random) -> list[dict]:
    start_boundary_days = [date(2021, 12, 30) + timedelta(n) for n in range(5)]
    recent_days = [date(2024, 3, 1) - timedelta(n) for n in range(125, -1, -1)]
    days = start_boundary_days + [day for day in recent_days if day.weekday() < 5]
    stocks = [
        "AAA.MX",
        "aaa.mx",
        "AAA.MX ",
        "ÑB-1",
        "FLAT",
        "SHORT",
        "TINY",
        "TK40",
        "HOLLOW",
        "600",
    ]
    bars: list[dict] = []

    def add_bar(symbol, day, fetched_at, **measures):
        time_zone = INDICES.get(symbol, "America/Mexico_City")
        bars.append(
            make_bar(len(bars), symbol, day, 77.7, time_zone, fetched_at, **measures)
        )

    for symbol in [*INDICES, *stocks]:
        close = rng.uniform(20, 200)
        for day in days[{"SHORT": -3, "TINY": -8}.get(symbol, 0) :]:
            if date(2023, 1, 1) < day < date(2024, 2, 10) and rng.random() < 0.02:
                continue
            open_price = close * rng.gauss(1, 0.01)
            close = close * rng.gauss(1, 0.02)
            high = max(open_price, close) + rng.random()
            low = min(open_price, close) - rng.random()
            values = [
                open_price,
                high,
                low,
                close,
                0.0 if symbol == "^SY" else rng.randrange(10**7),
            ]
            values = {"FLAT": [12.3] * 5, "HOLLOW": [*values[:4], None]}.get(
                symbol, values
            )
            is_late = day >= EARLY_FETCH_TIME.date() or rng.random() < 0.01
            add_bar(
                symbol,
                day,
                LATE_FETCH_TIME if is_late else EARLY_FETCH_TIME,
                **dict(zip(MEASURE_COLUMNS, values)),
            )

    refetch_time = LATE_FETCH_TIME + timedelta(hours=1)
    add_bar("AAA.MX", date(2023, 11, 14), refetch_time, close_price=math.nan)
    add_bar(
        "^NY", date(2023, 12, 5), EARLY_FETCH_TIME, volume=math.inf, low_price=-math.inf
    )
    add_bar("^NY", date(2023, 12, 5), refetch_time)
    add_bar("^IN", date(2023, 12, 20), EARLY_FETCH_TIME - timedelta(days=9))
    add_bar(
        "^IN",
        date(2024, 1, 10),
        refetch_time,
        high_price=1.0,
        low_price=2.0,
        volume=-1.0,
    )
    add_bar(
        "ÑB-1", date(2024, 1, 17), EARLY_FETCH_TIME - timedelta(days=9), close_price=0.0
    )
    add_bar("ÑB-1", date(2024, 3, 1), refetch_time, **dict.fromkeys(MEASURE_COLUMNS))
    add_bar("AAA.MX", None, EARLY_FETCH_TIME)
    add_bar("UNDATED", None, LATE_FETCH_TIME)
    bars += [
        {**bar, "bar_id": -1 - bar["bar_id"], "fetched_at": LATE_FETCH_TIME}
        for bar in bars[20:40]
    ]
    bars += bars[-30:] + bars[:10]
    rng.shuffle(bars)
    return bars


def _make_edge_case_artifacts(
    rng: random.Random, portfolios: list[dict]
) -> dict[str, list[dict]]:
    scalers, manifests, models = {}, {}, {}
    for portfolio in portfolios:
        portfolio_id, lags = portfolio["portfolio_id"], lag_names(portfolio)
        derived_features = [
            f"feature_{rng.randint(1, 3)}_{seed}" for seed in (0, 1, 2, 42, 907, 49999)
        ]
        scalers[portfolio_id] = {
            name: (
                rng.uniform(50, 150),
                rng.uniform(20, 60) * (1e5 if "Volume" in name else 1),
            )
            for name in lags
        }
        manifests[portfolio_id] = ["Target", *derived_features, *lags]
        model_features = rng.sample(derived_features[1:] + lags[:20], 12)
        models[portfolio_id] = {
            "trained_on": date(2024, 1, 15),
            "features": model_features,
            "coefficients": [rng.gauss(0, 0.3) for _ in model_features],
            "intercept": 0.1,
            "train_rows": 40,
            "total_rows": 46,
        }

    del scalers[2], manifests[2], models[2], models[3]
    scalers[4]["Close_REPLACED_L1"] = scalers[4].pop("Close_NY_L1")
    scalers[5] |= {
        "Open_NY_L1": (1.0, 0.0),
        "Low_IN_L2": (math.nan, 1.0),
        "Low_IN_L3": (0, 1e-320),
    }
    manifests[6][3:3] = [
        "feature_4_1",
        "feature_1_007",
        "feature_1_50000",
        "feature_1_3\n",
        "",
    ]
    manifests[6] += ['say "hi",\r\nthen', "feature_2_99999999999", "target", "FECHA"]
    manifests[7] = [*manifests[7][1:5], "Target", *manifests[7][1:], "Target"]
    models[7] |= {
        "features": ["Open_NY_L1"] * 2,
        "coefficients": [9e3, -1e3],
        "train_rows": 0,
    }
    models[8]["features"][:2] = ["Target", "feature_1_5"]
    models[9]["coefficients"].pop()
    models[10]["coefficients"][3] = models[10]["features"][5] = None
    manifests[11] = ["Target"]
    models[11] |= {"features": [], "coefficients": [], "intercept": 0.0}
    models[12] |= {"train_rows": 500, "total_rows": 600}
    scalers[13] = {"Close_OTHER_L1": (0.0, 1.0)}
    # An infinite scale makes a lag 0, so seed 0 divides by zero in a feature that no model uses.
    scalers[14] |= {lag_names(portfolios[13])[n]: (0.0, math.inf) for n in (63, 56)}
    manifests[14][1] = "feature_1_0"
    return {
        "saved_scalers": [
            dict(zip(COLUMNS["saved_scalers"], (portfolio_id, name, 50, *params)))
            for portfolio_id, params_by_feature in scalers.items()
            for name, params in params_by_feature.items()
        ],
        "saved_manifests": [
            {"portfolio_id": portfolio_id, "ordinal": 2 * position - 5, "feature": name}
            for portfolio_id, names in manifests.items()
            for position, name in reversed(list(enumerate(names)))
        ],
        "saved_models": [
            {"portfolio_id": portfolio_id, **model}
            for portfolio_id, model in models.items()
        ],
    }
