"""Landing CSV round trips are lossless for any text and numbers."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopline.sources import landing
from hoopline.sources.landing import split_csv
from helpers import raw_rows

# Names with the characters CSV must quote or keep: commas, quotes, line
# breaks, spaces at either end, no-break spaces and non-ASCII letters.
names = st.text(alphabet=st.sampled_from(list('ab ,"\n\r é-\'')), min_size=1, max_size=12)
numbers = st.one_of(st.none(), st.integers(min_value=-(2**40), max_value=2**40))
# Adding 0.0 turns -0.0 into 0.0, which the table stores as the same value.
ratios = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: x + 0.0))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(names, numbers, ratios), min_size=1, max_size=6))
def test_written_landing_files_parse_back_exactly(spark, rows):
    import tempfile

    ts = dt.datetime(2025, 10, 1, 23, 30, 0, 1, tzinfo=dt.timezone.utc)
    raw = raw_rows(spark, [
        {"player": name, "pts": pts, "fg_pct": pct, "year": 2024, "team_initials": "NYK", "_load_timestamp": ts}
        for name, pts, pct in rows
    ])
    root = tempfile.mkdtemp(prefix="hoopline-roundtrip-") + "/landing"
    landing.write_landing_files(raw.withColumn("_row_no", F.monotonically_increasing_id()), root, "_row_no").collect()
    back = landing.landed_rows(landing.list_landing_files(spark, root))
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


@given(fields=st.lists(st.lists(st.text(alphabet=st.sampled_from(list('ab ,"\n')), max_size=5), min_size=2, max_size=4), min_size=1, max_size=4))
def test_split_csv_reads_what_csv_writes(fields):
    import csv
    import io

    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows(fields)
    assert split_csv(out.getvalue()) == fields
