import pytest

from logweave.plans import clicks, devices, visits


def test_words_edge_cases(spark):
    from logweave.functions.text import words as split_words
    # made-up lines covering trailing, leading, doubled spaces, tabs and empty lines
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty ",), ("Zorvak zorvak",)], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty"], ["Zorvak", "zorvak"]]


def test_window_membership_six_by_four(spark):
    import datetime as dt
    from logweave.operators.windows import window_counts
    base = dt.datetime(1970, 1, 1)
    rows = [(base + dt.timedelta(seconds=s), "k") for s in (8, 9, 10, 11)]
    df = spark.createDataFrame(rows, "ts timestamp, key string")
    per_window = {r.window_start.second: r.n for r in window_counts(df, "ts", "6 seconds", "4 seconds", ["key"], "n")
                  .collect()}
    assert per_window == {4: 2, 8: 4}


def test_top_products_keep_underscored_names(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1, 0, 0, 5)
    clicks_per_line = [("u1 c a_x", 4), ("u1 c b", 3), ("u1 c c", 2), ("u1 c d", 2)]
    expanded = [line for line, k in clicks_per_line for _ in range(k)]
    rows = [(i, t, line) for i, line in enumerate(expanded)]
    df = spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, line string")
    got = clicks.top_products(df, "60 seconds", "10 seconds").where("window_start = '2024-03-01 00:00:00'") \
        .orderBy("rank_no").collect()
    assert [r.product for r in got] == ["a_x", "b", "c"]


def test_blacklist_keeps_false_flags(spark):
    import datetime as dt
    lines = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), "2024-03-01 ben"),
                                   (2, dt.datetime(2024, 3, 1), "2024-03-01 leo"),
                                   (3, dt.datetime(2024, 3, 1), "2024-03-01 amy")],
                                  "line_id long, arrival_ts timestamp, line string")
    listed = spark.createDataFrame([("ben", True), ("leo", False)], "name string, flag boolean")
    got = sorted(r.name for r in visits.allowed_visits(visits.parse_visits(lines), listed).collect())
    assert got == ["amy", "leo"]


def test_layout_from_runtime_schema(spark):
    from logweave.functions.layouts import LineLayout
    # made-up person lines: name and a padded age
    layout = LineLayout.from_ddl(",", "name string, age bigint", trim=("age",), non_empty=("name",))
    df = spark.createDataFrame([("Michael, 29",), ("Andy, 30",), ("Justin,19",), (",5",), ("Bad, x",), ("A,1,2",)],
                               "line string")
    got = sorted(tuple(r) for r in layout.parse(df).collect())
    assert got == [("Andy", 30), ("Justin", 19), ("Michael", 29)]


def test_device_signal_must_be_finite(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    # made-up readings: padded, empty, n/a, overflowing and impossible-date signals
    lines = [(1, t, "dv-1,camera, 12.5 ,2024-03-01"), (2, t, "dv-1,camera,,2024-03-01"),
             (3, t, "dv-1,camera,n/a,2024-03-01"), (4, t, "dv-1,camera," + "9" * 400 + ",2024-03-01"),
             (5, t, "dv-1,camera,3,2024-02-30"), (6, t, "dv-1,camera,.5,2024-03-02")]
    df = spark.createDataFrame(lines, "line_id long, arrival_ts timestamp, line string")
    got = sorted((r.line_id, r.signal) for r in devices.typed_readings(df).collect())
    assert got == [(1, 12.5), (6, 0.5)]


def test_null_or_empty(spark):
    from logweave.functions.text import null_or_empty
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "v string")
    assert [r[0] for r in df.select(null_or_empty("v")).collect()] == [False, True, True, False]


def test_folder_lines_stream(spark, scratch):
    import os
    from logweave.sources.streams import folder_lines
    from logweave.streaming.sinks import run_available
    folder = scratch + "/in"
    os.makedirs(folder)
    with open(folder + "/one.txt", "w") as fh:
        fh.write("a b\n\nc\n")
    q = (folder_lines(spark, folder, files_per_batch=1).writeStream.format("memory").queryName("folder_lines_test")
         .option("checkpointLocation", scratch + "/cp").trigger(availableNow=True).start())
    run_available(q)
    assert sorted(r.line for r in spark.table("folder_lines_test").collect()) == ["", "a b", "c"]
