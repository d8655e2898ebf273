"""Team pages: the stats table of each fetched HTML page as raw rows.

Only the HTML walk runs in Python: the standard library's ``html.parser``
inside an Arrow UDF turns each page into its last table's
header and complete rows of cell texts (markup inside comments and scripts
is not parsed; entities are decoded). Choosing the page per url, typing the
cells, and everything after is built-in Spark. Pages are independent, so
the parse is a narrow, per-partition step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopline.functions.columns import run_time
from hoopline.functions.layout import PAGE_HEADER, PLAYER_COLUMNS, RAW_COLUMNS, raw_schema
from hoopline.functions.text_pieces import text_pieces
from hoopline.operators.crawl import latest_successful_fetch
from hoopline.operators.joins import broadcast_if_small
from hoopline.sources.landing import DECIMAL, INTEGER
from hoopline.sources.storage import checkpointed, spread_for_python

# HTML's whitespace characters, stripped from both ends of a cell's text.
HTML_WHITESPACE = " \t\n\f\r"

PAGE_TABLE_TYPE = T.StructType(
    [
        T.StructField("has_table", T.BooleanType()),
        T.StructField("header_ok", T.BooleanType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


class _TableCollector(HTMLParser):
    """Collects, per ``<table>``, its rows of cell texts and whether each row closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[tuple[list[str], bool]]] = []
        self._open: list[int] = []
        self._saved: list[tuple] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def _end_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _end_row(self, complete: bool) -> None:
        self._end_cell()
        if self._row is not None and self._open:
            self.tables[self._open[-1]].append((self._row, complete))
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._saved.append((self._row, self._cell))
            self._row, self._cell = None, None
            self.tables.append([])
            self._open.append(len(self.tables) - 1)
        elif not self._open:
            return
        elif tag == "tr":
            if self._row is not None:
                self._end_row(complete=True)
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._end_cell()
            self._cell = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        if tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            if self._row is not None:
                self._end_row(complete=True)
        elif tag in ("thead", "tbody", "tfoot"):
            if self._row is not None:
                self._end_row(complete=True)
        elif tag == "table":
            if self._row is not None:
                self._end_row(complete=True)
            self._open.pop()
            self._row, self._cell = self._saved.pop()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def finish(self) -> None:
        """End of input: a row still open was cut off, so it is incomplete."""
        self._end_row(complete=False)


def _clean(text: str) -> str | None:
    text = text.strip(HTML_WHITESPACE)
    return text or None


def parse_stats_table(html: str | None, header: list[str] = PAGE_HEADER) -> dict | None:
    """The last table of a page: whether there is one, whether its first row
    names ``header`` exactly, and its later complete rows as cell texts."""
    if html is None:
        return None
    collector = _TableCollector()
    collector.feed(html)
    collector.close()
    collector.finish()
    if not collector.tables:
        return {"has_table": False, "header_ok": False, "rows": []}
    rows = collector.tables[-1]
    header_ok = bool(rows) and [(_clean(c) or "") for c in rows[0][0]] == list(header)
    body = [[_clean(c) for c in cells] for cells, complete in rows[1:] if complete] if header_ok else []
    return {"has_table": True, "header_ok": header_ok, "rows": body}


def _stats_tables(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    table = pa.struct({"has_table": pa.bool_(), "header_ok": pa.bool_(), "rows": pa.list_(pa.list_(pa.string()))})
    for htmls in text_pieces(batches):
        yield pa.array(map(parse_stats_table, htmls), table)


# ``parse_stats_table`` over a column of pages. Declared non-deterministic so
# the optimizer never copies the call into a pushed-down filter (which would
# parse every page twice).
stats_tables = F.arrow_udf(_stats_tables, PAGE_TABLE_TYPE).asNondeterministic()


def typed_cell(cell: Column, typ: str) -> Column:
    """A cell's value: numbers lose ',' separators; unparseable is NULL."""
    if typ == "string":
        return cell
    plain = F.regexp_replace(cell, ",", "")
    # Spark's cast also takes "12d", "3F" and "NaN" for numbers.
    if typ == "bigint":
        return F.when(plain.rlike(INTEGER), plain.try_cast("long"))
    return F.when(plain.rlike(DECIMAL), plain.try_cast("double"))


def successful_pages(pages: DataFrame) -> DataFrame:
    """Fetches without error that returned a document."""
    return pages.where(F.col("error").isNull() & F.col("html").isNotNull())


# The newest-fetch table is one id per url (8 bytes a row): broadcast it up
# to this many urls, so pages are filtered where they are read and their
# html is never shuffled.
LATEST_BROADCAST_MAX_ROWS = 2_000_000


def _chosen_ids(pages: DataFrame) -> DataFrame:
    return broadcast_if_small(latest_successful_fetch(pages), LATEST_BROADCAST_MAX_ROWS)


def page_rows(pages: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows of each url's latest page, with ``_row_no`` (order on the page).

    The latest page is the newest successful fetch (largest ``fetched_at``,
    then ``page_id``). It is chosen on small columns. Few choices are broadcast
    and pages filtered before they are parsed; with more, every page is parsed
    where it is read and the parsed rows are joined, so html is never shuffled.
    """
    chosen = checkpointed(latest_successful_fetch(pages))
    few = chosen.count() <= LATEST_BROADCAST_MAX_ROWS
    found = spread_for_python(successful_pages(pages))
    if few:
        found = found.join(F.broadcast(chosen), "page_id", "left_semi")
    parsed = found.select("page_id", "team_initials", "season", stats_tables(F.col("html")).alias("_t"))
    if not few:
        parsed = parsed.join(chosen, "page_id", "left_semi")
    exploded = parsed.select(
        "team_initials", "season", F.posexplode(F.col("_t.rows")).alias("_row_no", "_cells")
    )
    stats = [
        typed_cell(F.get(F.col("_cells"), i), typ).cast(raw_schema()[name].dataType).alias(name)
        for i, (name, _, typ, _) in enumerate(PLAYER_COLUMNS[:30])
    ]
    return exploded.select(
        *stats,
        F.col("season").cast("long").alias("year"),
        F.col("team_initials"),
        run_time(at).alias("_load_timestamp"),
        F.col("_row_no"),
    )


def extract_team_pages(pages: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows (33 columns) from the last table of each url's latest page."""
    return page_rows(pages, at).select(*RAW_COLUMNS)


def page_extraction_report(pages: DataFrame) -> DataFrame:
    """Per successful fetch: table found, header right, rows found, chosen page."""
    chosen = _chosen_ids(pages).withColumn("is_latest", F.lit(True))
    parsed = spread_for_python(successful_pages(pages)).select(
        "page_id", "url", stats_tables(F.col("html")).alias("_t")
    )
    return parsed.join(chosen, "page_id", "left").select(
        "page_id",
        "url",
        F.col("_t.has_table").alias("has_table"),
        F.col("_t.header_ok").alias("header_ok"),
        F.when(F.col("_t.header_ok"), F.size("_t.rows")).otherwise(0).cast("long").alias("rows_found"),
        F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
    )
