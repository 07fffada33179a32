"""Tests for loading staged CSV files. The malformed files are intentionally corrupted."""

import csv
import io
import math
import random
import re
from datetime import date

import pytest

from closecast.plans.staged import loads
from closecast.sources import tables
from closecast.sources.outputs import Outputs
from closecast.streaming.staged import stream_staged_price_loads
from tests import made_up
from tests.compare import index_rows_by_key
from tests.made_up import make_staged_file

ROW = "2021-03-04,1,2,3,4,5"

PRICE_FILE_CASES = {
    None: ("empty", None),
    "": ("empty", None),
    "\n\r\n": ("empty", None),
    "any header": ("ok", 0),
    f"\n\nh\r\n{ROW}\r\n\r\n{ROW}": ("ok", 2),
    f'a"b,"c\n""d"", e"\n{ROW}\n': ("ok", 1),
    'h\n"2020-02-29","",inf,-inf,"+.5e-3",7.\n,,,,,': ("ok", 2),
    'h\n"2021-03': ("open_quote", None),
    f'h\n{ROW},6\n"a""': ("open_quote", None),
    '"': ("open_quote", None),
    f"h\n{ROW},\nnot a date,1,2,3,4,5": ("field_count", None),
    'h\n""': ("field_count", None),
    "h\n ": ("field_count", None),
    **{
        f"h\n{day},1,2,3,4,5": ("bad_value", None)
        for day in ("2021-02-29", "2021-3-4", "0000-01-01", "2021-03-04 ", "04/03/2021")
    },
    **{
        f"h\n2021-03-04,1,2,3,4,{value}": ("bad_value", None)
        for value in (
            " 5",
            "5\r",
            '"5\n"',
            '"1,5"',
            '"5"0',
            "NaN",
            "Infinity",
            "5d",
            "0x1p3",
            "1e",
            "٥",
        )
    },
}

MODEL_FILE_CASES = {
    "h\n2021-03-04,1,0.5,\n,,inf,1e400": ("ok", 2),
    "h\n2021-03-04,1.0,0.5,1": ("bad_value", None),
    "h\n2021-03-04,99999999999999999999,0.5,1": ("bad_value", None),
    "h\n2021-03-04,1,0.5": ("field_count", None),
}


def parse_reference_csv(
    csv_text: str | None, kind: str, field_count: int
) -> list[tuple] | None:
    """Parse typed records with Python's CSV reader, returning None if the file is invalid."""

    def parse_field(field: str, convert, pattern: str):
        if field and not re.fullmatch(pattern, field):
            raise ValueError(field)
        return convert(field) if field else None

    def parse_record(fields: list[str]) -> tuple:
        if len(fields) != field_count:
            raise ValueError(fields)
        day = parse_field(fields[0], date.fromisoformat, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
        numbers = [
            parse_field(field, float, "[0-9eE.+-]+|-?inf") for field in fields[1:]
        ]
        return (
            (day, *numbers)
            if kind == "price"
            else (day, parse_field(fields[1], int, ".+"), numbers[1:])
        )

    try:
        _, *records = filter(
            None, csv.reader(io.StringIO(csv_text or "", newline=""), strict=True)
        )
        return [parse_record(fields) for fields in records]
    except (csv.Error, ValueError):
        return None


def test_validation_reports_first_failing_check_per_file(spark, tmp_path):
    cases = [
        *(
            (csv_text, "price", 1, expected)
            for csv_text, expected in PRICE_FILE_CASES.items()
        ),
        *(
            (csv_text, "model", 1, expected)
            for csv_text, expected in MODEL_FILE_CASES.items()
        ),
        (None, "model", 2, ("no_manifest", None)),
        ("h", "Price", 1, ("unknown_kind", None)),
        ('"h"\n' + f"{ROW}\n" * 50_000, "price", 3, ("ok", 50_000)),
    ]
    files = [
        make_staged_file(n, portfolio_id, csv_text, kind)
        for n, (csv_text, kind, portfolio_id, _) in enumerate(cases)
    ]
    manifest = [
        {"portfolio_id": 1, "ordinal": n, "feature": f}
        for n, f in enumerate(["a", "Target", "b"])
    ]
    input_dir = made_up.write_tables(
        tmp_path, {"staged_files": files * 2, "saved_manifests": manifest}
    )
    rows = index_rows_by_key(loads.validate_staged_files(spark, input_dir), "file_id")
    actual = [(rows[n].status, rows[n].data_rows) for n in range(len(cases))]
    assert actual == [case[-1] for case in cases]
    assert sorted(n for n, row in rows.items() if row.wins) == [
        6,
        len(PRICE_FILE_CASES),
        len(cases) - 1,
    ]


def test_fuzzed_files_match_python_csv_reader(spark, tmp_path):
    rng, csv_texts = random.Random(1), []
    for _ in range(1500):
        tokens = [
            'h,"a',
            "\n",
            'b"',
            "\r\n",
            *'2021-03-04,"1",2.5,,4e2,"-5"',
            "\n",
            *ROW,
            "\n",
        ]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randrange(2)] = [
                rng.choice(['"', '""', ",", "\n", "\r\n", "", "7"])
            ]
        csv_texts.append("".join(tokens))
    input_dir = made_up.write_tables(
        tmp_path,
        {"staged_files": [make_staged_file(n, n, t) for n, t in enumerate(csv_texts)]},
    )
    loaded_rows = index_rows_by_key(
        loads.load_staged_price_files(spark, input_dir), "portfolio_id", "record_no"
    )
    for portfolio_id, csv_text in enumerate(csv_texts):
        # The loader does not validate headers, but Python rejects text after a closing quote.
        lines = io.StringIO(csv_text, newline="")
        next(filter(None, csv.reader(lines)))
        expected = parse_reference_csv("h\n" + lines.read(), "price", 6) or []
        actual = [
            tuple(loaded_rows[portfolio_id, n])[3:]
            for n in range(1, 5)
            if (portfolio_id, n) in loaded_rows
        ]
        assert actual == expected, csv_text


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        ("price", loads.load_staged_price_files),
        ("price", stream_staged_price_loads),
        ("model", loads.load_staged_model_files),
    ],
)
def test_loads_latest_valid_file_idempotently(
    spark, sample_market, tmp_path, kind, job
):
    features = (
        sample_market.table("saved_manifests").to_pandas().query("feature != 'Target'")
    )
    field_counts = (features.groupby("portfolio_id").size() + 2).to_dict()
    latest_records, rejected_ids = {}, set()
    for file in sorted(
        sample_market.rows("staged_files"), key=lambda f: (f["staged_at"], f["file_id"])
    ):
        if file["file_kind"] == kind:
            field_count = (
                6 if kind == "price" else field_counts.get(file["portfolio_id"])
            )
            records = (
                parse_reference_csv(file["csv_text"], kind, field_count)
                if field_count
                else None
            )
            if records is None:
                rejected_ids.add(file["file_id"])
            else:
                latest_records[file["portfolio_id"]] = [
                    (file["file_id"], *record) for record in records
                ]
    expected = {
        (portfolio_id, n): row
        for portfolio_id, rows in latest_records.items()
        for n, row in enumerate(rows, 1)
    }

    for _ in range(2):
        loaded_rows = index_rows_by_key(
            job(spark, sample_market.folder, str(tmp_path)), "portfolio_id", "record_no"
        )
        assert {key: tuple(row)[2:] for key, row in loaded_rows.items()} == expected
        quarantine_df = Outputs(spark, str(tmp_path)).read(tables.QUARANTINED_FILES)
        assert set(index_rows_by_key(quarantine_df, "file_id")) == rejected_ids
