import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.ranking import global_row_number, top_n_per_group


def test_global_row_number_matches_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(13)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.id): r.rn for r in global_row_number(df, order, name="rn", group_by=["g"]).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want
    plain = {r.id: r.rn for r in global_row_number(df, order, name="rn").collect()}
    assert sorted(plain.values()) == list(range(1, 2001))
    want_plain = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert plain == want_plain


def test_numbering_does_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i, f"k{i % 97:03d}-{i}") for i in range(500)], "id long, k string")
    a = {r.k: r.n for r in global_row_number(df.repartition(1), [F.col("k").asc()], name="n").collect()}
    b = {r.k: r.n for r in global_row_number(df.repartition(17), [F.col("k").asc()], name="n").collect()}
    assert a == b


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("x", i, 10 - i) for i in range(8)] + [(None, 1, 5)], "g string, id long, v long")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    assert sorted((r.g, r.position, r.id) for r in got if r.g == "x") == [("x", 1, 0), ("x", 2, 1), ("x", 3, 2)]
    assert [(r.position, r.id) for r in got if r.g is None] == [(1, 1)]
