"""Column expressions checked against plain-Python versions on generated inputs."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logweave.functions.layouts import TRAFFIC
from logweave.functions.text import words
from logweave.functions.values import ratio_half_up

LINE = st.text(alphabet=[" ", "a", "b", "\t", "é", "Ｚ", "\r"], max_size=12)


def python_words(line: str) -> list[str]:
    stripped = line.rstrip(" ")
    return [] if stripped == "" and line != "" else stripped.split(" ")


def python_half_up(r: int, v: int):
    if v == 0:
        return None
    q = Fraction(r, v) * 100
    return float((q + Fraction(1, 2)).__floor__()) / 100


def python_traffic(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    parts = [p.strip(" ") for p in line.split("\t")]
    if len(parts) != 4 or parts[1] == "":
        return None
    def integer(p):
        body = p[1:] if p.startswith("-") else p
        return int(p) if body.isdigit() and body.isascii() and -2**63 <= int(p) < 2**63 else None
    ts, up, down = integer(parts[0]), integer(parts[2]), integer(parts[3])
    return None if None in (ts, up, down) else (ts, parts[1], up, down)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=60))
def test_words_match_plain_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.w for r in df.select("i", words("line").alias("w")).collect()}
    assert all(got[i] == python_words(s) for i, s in enumerate(lines))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=60))
def test_half_up_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "r long, v long")
    got = [r[0] for r in df.select(ratio_half_up("r", "v")).collect()]
    assert got == [python_half_up(r, v) for r, v in pairs]


FIELD = st.sampled_from(["12", " 7 ", "-3", "x", "", "1.5", "99999999999999999999", "٣", "0"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(FIELD, min_size=2, max_size=5), st.booleans()), min_size=1, max_size=60))
def test_traffic_layout_matches_plain_parser(spark, specs):
    lines = ["\t".join(fields) + ("\r" if cr else "") for fields, cr in specs]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (tuple(r.rec) if r.rec else None) for r in df.select("i", TRAFFIC.record("line").alias("rec")).collect()}
    assert all(got[i] == python_traffic(s) for i, s in enumerate(lines))


def python_news(value: str):
    import datetime as dt
    parts = value.split(" ")
    if len(parts) != 6:
        return None
    cdate, ts, user, page, section, action = parts
    try:
        if len(cdate) != 10 or not cdate[:4].isdigit() or cdate[4] != "-" or cdate[7] != "-":
            return None
        day = dt.date(int(cdate[:4]), int(cdate[5:7]), int(cdate[8:10]))
    except ValueError:
        return None

    def integer(p):
        body = p[1:] if p.startswith("-") else p
        return int(p) if body.isascii() and body.isdigit() and -2**63 <= int(p) < 2**63 else None

    def nullable(p):
        return (True, None) if p == "null" else ((integer(p) is not None), integer(p))
    ts_v = integer(ts)
    (u_ok, u), (g_ok, g) = nullable(user), nullable(page)
    if ts_v is None or not u_ok or not g_ok or action not in ("view", "register"):
        return None
    return (day, ts_v, u, g, None if section == "null" else section, action)


TOKENS = {
    "cdate": ["2024-03-01", "2024-02-30", "2024-3-01", "null", "2024-03-0x"],
    "ts": ["1709251244262", "-5", "x", "", "1.5"],
    "id": ["7", "null", "u123", "", "0012", "-1"],
    "section": ["sport", "null", "", "NULL"],
    "action": ["view", "register", "View", "click"],
}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(TOKENS["cdate"]), st.sampled_from(TOKENS["ts"]),
                          st.sampled_from(TOKENS["id"]), st.sampled_from(TOKENS["id"]),
                          st.sampled_from(TOKENS["section"]), st.sampled_from(TOKENS["action"]),
                          st.sampled_from(["", " ", " extra"])), min_size=1, max_size=80))
def test_news_layout_matches_plain_parser(spark, specs):
    from logweave.functions.layouts import NEWS_MESSAGE
    values = [" ".join(spec[:6]) + spec[6] for spec in specs]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: (tuple(r.rec) if r.rec else None)
           for r in df.select("i", NEWS_MESSAGE.record("value").alias("rec")).collect()}
    assert all(got[i] == python_news(v) for i, v in enumerate(values))


def python_date(text: str):
    import datetime as dt
    if len(text) != 10 or text[4] != "-" or text[7] != "-" or not (text[:4] + text[5:7] + text[8:]).isdigit() \
            or not text.isascii():
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def python_visit(line: str):
    parts = line.split(" ")
    if len(parts) != 2 or parts[1] == "":
        return None
    day = python_date(parts[0])
    return None if day is None else (day, parts[1])


def python_reading(line: str):
    import math
    import re
    parts = line.split(",")
    if len(parts) != 4:
        return None
    signal_text = parts[2].strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", signal_text):
        return None
    signal = float(signal_text)
    day = python_date(parts[3])
    if day is None or math.isinf(signal):
        return None
    return (parts[0], parts[1], signal, day)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["2024-03-01", "2024-02-30", "2024-03-1", "", "x"]),
                          st.sampled_from([" ", "  ", ""]),
                          st.sampled_from(["ann", "Ann", "", "bo b", "é"])), min_size=1, max_size=60))
def test_visit_layout_matches_plain_parser(spark, specs):
    from logweave.functions.layouts import VISIT
    lines = [d + sep + n for d, sep, n in specs]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (tuple(r.rec) if r.rec else None) for r in df.select("i", VISIT.record("line").alias("rec")).collect()}
    assert all(got[i] == python_visit(s) for i, s in enumerate(lines))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["dv-1", "", "d,x"]), st.sampled_from(["camera", "", "Beacon"]),
                          st.sampled_from(["12.5", " 3 ", "n/a", "", ".5", "1.", "-2", "1e3", "9" * 400]),
                          st.sampled_from(["2024-03-01", "2024-02-30", "2024-03-01 "])), min_size=1, max_size=60))
def test_device_layout_matches_plain_parser(spark, specs):
    from logweave.functions.layouts import DEVICE_READING
    lines = [",".join(spec) for spec in specs]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: (tuple(r.rec) if r.rec else None)
           for r in df.select("i", DEVICE_READING.record("line").alias("rec")).collect()}
    assert all(got[i] == python_reading(s) for i, s in enumerate(lines))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3", None]), st.one_of(st.none(), st.integers(0, 5))),
                min_size=1, max_size=200), st.integers(1, 6))
def test_global_positions_match_sorted_enumeration(spark, rows, partitions):
    from pyspark.sql import functions as F
    from logweave.operators.ranking import with_position
    data = [(i, d, s) for i, (d, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, dept string, salary long").repartition(partitions)
    order = [F.col("dept").desc(), F.col("salary").desc_nulls_last(), F.col("id").asc()]
    got = sorted((r.seq, r.id) for r in with_position(df, order, "seq").collect())

    def key(row):  # dept descending (NULL last), salary descending (NULL last), id ascending
        i, d, s = row
        return (d is None, "" if d is None else "".join(chr(0x10FFFF - ord(c)) for c in d),
                s is None, -(s or 0), i)
    want = [(pos + 1, r[0]) for pos, r in enumerate(sorted(data, key=key))]
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.sampled_from(["x", "y", "é"]))), max_size=40),
       st.lists(st.tuples(st.integers(2, 6), st.one_of(st.none(), st.sampled_from(["p", "q"]))), max_size=40))
def test_cogroup_matches_python_grouping(spark, left, right):
    from logweave.operators.grouping import cogroup_lists
    lhs = spark.createDataFrame(left, "k int, v string")
    rhs = spark.createDataFrame(right, "k int, w string")
    got = {r.k: (r.l, r.r) for r in cogroup_lists(lhs, rhs, "k", "v", "w", "l", "r").collect()}

    def ordered(values):  # NULL first, then by code point
        return sorted(values, key=lambda v: (v is not None, v or ""))
    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {k: (ordered([v for kk, v in left if kk == k]), ordered([w for kk, w in right if kk == k])) for k in keys}
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "", "a "]), st.integers(0, 3)), min_size=1, max_size=60))
def test_first_deliveries_match_python(spark, msgs):
    import datetime as dt
    from logweave.plans.news import first_deliveries
    t0 = dt.datetime(2024, 3, 1)
    rows = [(i, 0, i, t0 + dt.timedelta(seconds=s), v) for i, (v, s) in enumerate(msgs)]
    df = spark.createDataFrame(rows, "msg_id long, kpartition int, koffset long, arrival_ts timestamp, value string")
    got = {r.value: r.msg_id for r in first_deliveries(df).collect()}
    want = {}
    for i, (v, s) in sorted(enumerate(msgs), key=lambda x: (x[1][1], x[0])):
        want.setdefault(v, i)
    assert got == want


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10**8), min_size=1, max_size=60),
       st.sampled_from([(6, 4), (10, 5), (60, 10), (600, 300), (7, 3)]))
def test_window_counts_match_window_arithmetic(spark, micros_list, length_slide):
    import datetime as dt
    from collections import Counter
    from logweave.operators.windows import window_counts
    length, slide = length_slide
    epoch = dt.datetime(1970, 1, 1)
    rows = [(epoch + dt.timedelta(microseconds=m), "k") for m in micros_list]
    df = spark.createDataFrame(rows, "ts timestamp, key string")
    got = {int((r.window_start - epoch).total_seconds() * 1_000_000): r.n
           for r in window_counts(df, "ts", f"{length} seconds", f"{slide} seconds", ["key"], "n").collect()}
    want = Counter()
    length_us, slide_us = length * 1_000_000, slide * 1_000_000
    for m in micros_list:
        start = m - m % slide_us
        while start + length_us > m:
            want[start] += 1
            start -= slide_us
    assert got == dict(want)
