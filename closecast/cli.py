"""Command-line interface: ``python -m closecast <job> --input-dir <folder> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import get_args

from pyspark.sql import DataFrame

from closecast.numerics.logistic import Setting
from closecast.plans.bars import audits, ingest
from closecast.plans.features import incremental, refresh, replay
from closecast.plans.panels import alignment, lags
from closecast.plans.reports import (
    accuracy,
    dashboard,
    forecasts,
    history,
    monitoring,
    prices,
)
from closecast.plans.staged import loads
from closecast.plans.training import fits, publish, search, selection, train
from closecast.session import build_session
from closecast.streaming import bars, staged
from closecast.streaming.runner import Pace

JOB_MODULES = (
    *(ingest, audits, alignment, lags, replay, refresh, incremental, loads),
    *(search, selection, fits, train, publish),
    *(prices, forecasts, accuracy, monitoring, dashboard, history),
    *(bars, staged),
)


def parse_timestamp(text: str) -> datetime:
    """an ISO timestamp, in UTC unless it has an offset"""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def parse_date(text: str) -> date:
    """a date as YYYY-MM-DD"""
    return date.fromisoformat(text)


def parse_setting(text: str) -> Setting:
    """l1 or l2, C, and penalised or free for the intercept, as in l2,0.001,penalised"""
    penalty, c, intercept = text.split(",")
    return Setting(penalty, float(c), bool(["free", "penalised"].index(intercept)))


def parse_stream_trigger(text: str) -> Pace:
    """files per batch and, to keep the stream running, seconds between polls, as in 1000,60"""
    files_per_batch, _, poll_seconds = text.partition(",")
    return Pace(int(files_per_batch), float(poll_seconds) if poll_seconds else None)


def parse_bool(text: str) -> bool:
    """yes or no"""
    return bool(["no", "yes"].index(text))


PARSERS = {
    bool: parse_bool,
    datetime: parse_timestamp,
    date: parse_date,
    Setting: parse_setting,
    Pace: parse_stream_trigger,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closecast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--input-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="write the result to this new folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = (*get_args(param.annotation), param.annotation)[0]
            parse_fn = PARSERS.get(param_type)
            # Jobs default to fixed dates for reproducibility. Override those defaults, since
            # production runs should not rely on them.
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=parse_fn or param_type,
                default={"as_of": date.today(), "cutoff": None}.get(
                    param.name, param.default
                ),
                required=param.name == "cutoff",
                help=f"{parse_fn.__doc__ if parse_fn else ''} (default: %(default)s)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    result_dir = options.pop("result_dir")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
