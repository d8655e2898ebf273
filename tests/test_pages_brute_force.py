"""Page tables against an independent regex-based reading of the same pages."""

import html
import re

import pytest

from hoopline.functions.layout import PAGE_HEADER
from hoopline.sources.pages import parse_stats_table

HIDDEN = re.compile(r"<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", re.S | re.I)
UNCLOSED = re.compile(r"<!--.*|<script\b.*|<style\b.*", re.S | re.I)
ROW = re.compile(r"<tr\b[^>]*>(.*?)</tr\s*>", re.S | re.I)
CELL = re.compile(r"<t[dh]\b[^>]*>(.*?)(?=</t[dh]\s*>|<t[dh]\b|$)", re.S | re.I)
TAG = re.compile(r"<[^>]*>")


def _regex_table(page: str):
    visible = UNCLOSED.sub("", HIDDEN.sub("", page))
    start = visible.lower().rfind("<table")
    if start < 0:
        return {"has_table": False, "header_ok": False, "rows": []}
    rows = [[html.unescape(TAG.sub("", c)).strip(" \t\n\f\r") or None for c in CELL.findall(r)] for r in ROW.findall(visible[start:])]
    header_ok = bool(rows) and [c or "" for c in rows[0]] == PAGE_HEADER
    return {"has_table": True, "header_ok": header_ok, "rows": rows[1:] if header_ok else []}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_regex_reading(spark, data_root, scale):
    pages = spark.read.parquet(f"{data_root}/{scale}/team_pages.parquet").where("html IS NOT NULL").select("page_id", "html").collect()
    assert pages
    for p in pages:
        assert parse_stats_table(p.html) == _regex_table(p.html), p.page_id
