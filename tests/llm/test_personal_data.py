"""Personal data; all addresses and numbers are made up for the test."""

import hashlib
import random
import re
import time

from hoopline.llm.personal_data import find_personal_data, personal_data_report, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if passes(kind, m.group())]


def random_texts():
    rng = random.Random(1)
    parts = ["a@b.c_d@e.f", "x@y", "@", ".", "@@", "é", " ", "-", "+", "(", "1", "0", "255", "256", "10.0.0.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (555) 010-9999", "79927398713", "%", "٣", "000"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(4000)]


def test_strict_forms_against_plain_patterns():
    for text in random_texts():
        assert strict_spans(text) == expected(text), text


def test_long_runs_take_linear_time():
    started = time.monotonic()
    for unit in ("1", "a", "1.", "@", "a@", "+", "1 ", "(", "+1(", "1:", ":"):
        strict_spans(unit * 200_000)
    assert time.monotonic() - started < 20


def test_report(spark):
    texts = [None, "", "clean", "ü bob@example.com and 10.0.0.1, 999.1.1.1 or 4111-1111-1111-1111 or +1 (555) 010-9999.", *random_texts()[:200]]
    rows = [(i // 2, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "y")]
    got = personal_data_report(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)).collect()
    want = []
    for i, text, _ in rows:
        spans = expected(text or "")
        line = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        want.append((i, *[sum(k == s[0] for s in spans) for k in PATTERNS], hashlib.sha256(line.encode()).hexdigest()))
    assert sorted([tuple(r)[:6] for r in got], key=repr) == sorted(want, key=repr)
    assert [r.spans for r in got if r.doc_id is None] == ["email:2:17,ip:22:30,card:45:64,phone:68:85"]


def test_context_finds_numbers_of_looser_form(spark):
    rng = random.Random(2)
    number = lambda: f"{rng.randrange(200, 999)} 010 {rng.randrange(1000, 9999)}"
    texts = [f"{rng.choice(['Hi', 'So'])} please call me at +1 {number()} today" for _ in range(40)]
    texts += ["Well, please call me at 555 010 4477 today", "order 555 010 4478 was sent", "the order 555 010 4477 too"]
    texts += [f"the order {number()} was sent" for _ in range(40)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    more = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if not s.seed] for r in found.collect()}
    # A number that is known to be a phone number is one everywhere.
    assert {i: s for i, s in more.items() if s} == {40: [("phone", "555 010 4477")], 42: [("phone", "555 010 4477")]}


def test_without_documents(spark):
    assert personal_data_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
