"""Landing validation and parsing against a plain-Python version, file by file."""

import csv
import datetime as dt
import io
import re

import pytest

from hoopline.functions.layout import FILE_HEADER, PLAYER_COLUMNS
from hoopline.plans import jobs

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")
STAMP = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _parse(field: str, typ: str):
    if field == "":
        return None, True
    if typ == "string":
        return field, True
    if typ == "double":
        return (float(field), True) if DECIMAL.match(field) else (None, False)
    if typ == "bigint":
        return (int(field), True) if INTEGER.match(field) and -(2**63) <= int(field) < 2**63 else (None, False)
    if not STAMP.match(field):
        return None, False
    try:
        when = dt.datetime.fromisoformat(field).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None, False
    return when, True


def _check(text: str):
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header_ok = bool(records) and records[0] == FILE_HEADER
    data = records[1:]
    rows, bad = [], 0
    for r in data:
        ok = len(r) == len(PLAYER_COLUMNS)
        values = []
        if ok:
            for field, (_, _, typ, _) in zip(r, PLAYER_COLUMNS):
                value, good = _parse(field, typ)
                ok = ok and good
                values.append(value)
        bad += not ok
        rows.append(tuple(values))
    valid = header_ok and bad == 0
    return header_ok, len(data), (bad if header_ok else None), valid, rows if valid else []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_and_rows_match_plain_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    files = spark.read.parquet(f"{data_dir}/landed_files.parquet").select("blob_name", "content").collect()
    expected = {f.blob_name: _check(f.content) for f in files}
    got = {r.blob_name: (r.header_ok, r.data_rows, r.bad_rows, r.valid) for r in jobs.landing_file_validation(spark, data_dir).collect()}
    assert got == {k: v[:4] for k, v in expected.items()}
    parsed = jobs.full_refresh_ingest(spark, data_dir).collect()
    as_tuples = sorted((tuple(r) for r in parsed), key=repr)
    want = sorted((row for v in expected.values() for row in v[4]), key=repr)
    assert len(as_tuples) == len(want)

    def norm(row):
        return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in row)

    assert sorted(map(norm, as_tuples), key=repr) == sorted(map(norm, want), key=repr)
