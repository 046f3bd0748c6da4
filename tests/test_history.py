import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.history import as_of, build_history, current_versions, merge_history

T1, T2, T3 = dt.datetime(1996, 1, 1, 2), dt.datetime(1996, 1, 8, 2), dt.datetime(1996, 1, 15, 2)
SCHEMA = "k string, v string, uploaded_at timestamp_ntz"


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    def key(row):
        return tuple((x is None, x if x is not None else 0) for x in row)
    return sorted(((r.k, r.v, r.valid_from, r.valid_to) for r in df.collect()), key=key)


def test_first_load_opens_every_key(spark):
    h = build_history(batch(spark, [("A", "x", T1), ("B", "y", T1), ("C", "z", T1), ("C", "z", T1)]), ["k"])
    assert rows_of(h) == [("A", "x", T1, None), ("B", "y", T1, None), ("C", "z", T1, None)]


def test_second_load_closes_and_opens(spark):
    h1 = build_history(batch(spark, [("A", "x", T1), ("B", "y", T1), ("C", "z", T1)]), ["k"])
    h2 = merge_history(h1, batch(spark, [("A", "w", T2), ("B", "y", T2), ("D", "v", T2)]), ["k"])
    assert rows_of(h2) == [("A", "w", T2, None), ("A", "x", T1, T2), ("B", "y", T1, T2), ("B", "y", T2, None),
                           ("C", "z", T1, None), ("D", "v", T2, None)]
    # replaying either load changes nothing
    assert rows_of(merge_history(h2, batch(spark, [("A", "w", T2), ("B", "y", T2), ("D", "v", T2)]), ["k"])) == rows_of(h2)
    assert rows_of(merge_history(h2, batch(spark, [("A", "x", T1), ("B", "y", T1), ("C", "z", T1)]), ["k"])) == rows_of(h2)


def test_one_by_one_equals_all_at_once(spark):
    loads = [[("A", "x", T1), ("B", "y", T1)], [("A", "w", T2), ("C", "q", T2)], [("B", None, T3), ("A", "w", T3)]]
    all_at_once = build_history(batch(spark, [r for load in loads for r in load]), ["k"])
    h = build_history(batch(spark, loads[0]), ["k"])
    for load in loads[1:]:
        h = merge_history(h, batch(spark, load), ["k"])
    assert rows_of(h) == rows_of(all_at_once)
    assert sorted(r.scd_id for r in h.collect()) == sorted(r.scd_id for r in all_at_once.collect())


def test_laws_one_open_version_and_meeting_intervals(spark):
    loads = [("A", "x", T1), ("A", "y", T2), ("A", "y", T3), ("B", "b", T2), ("B", "b", T2)]
    h = build_history(batch(spark, loads), ["k"])
    open_counts = {r.k: r.n for r in current_versions(h).groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert open_counts == {"A": 1, "B": 1}
    a = sorted((r.valid_from, r.valid_to) for r in h.where("k = 'A'").collect())
    assert a == [(T1, T2), (T2, T3), (T3, None)]
    assert h.select("scd_id").distinct().count() == h.count()


def test_conflicting_rows_refuse_the_batch(spark):
    with pytest.raises(Exception, match="different values"):
        build_history(batch(spark, [("A", "x", T1), ("A", "y", T1)]), ["k"]).collect()


def test_null_key_refuses_the_batch(spark):
    with pytest.raises(Exception, match="null"):
        build_history(batch(spark, [(None, "x", T1), ("A", "y", T1)]), ["k"]).collect()


def test_as_of(spark):
    h = build_history(batch(spark, [("A", "x", T1), ("A", "w", T2), ("D", "v", T2)]), ["k"])
    assert sorted((r.k, r.v) for r in as_of(h, T2).collect()) == [("A", "w"), ("D", "v")]
    assert sorted((r.k, r.v) for r in as_of(h, T1).collect()) == [("A", "x")]


def test_composite_key_id(spark):
    df = spark.createDataFrame([(10248, 11, 1.0, T1)], "order_id long, product_id long, p double, uploaded_at timestamp_ntz")
    h = build_history(df, ["order_id", "product_id"], id_col="id")
    assert h.columns[0] == "id" and h.first().id == "10248_11"


def test_history_by_ranges_needs_one_shuffle(spark):
    rows = spark.range(40).selectExpr("id % 10 AS order_id", "id AS freight",
                                      "timestamp_ntz'1999-01-04' + make_dt_interval(id DIV 10) AS uploaded_at")
    ranged = build_history(rows, ["order_id"], ranges_of="order_id")
    assert ranged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert ranged.exceptAll(build_history(rows, ["order_id"])).count() == 0 < ranged.count() == 40
