from pyspark.sql import functions as F

from larder.operators import checks as C


def test_row_checks_pass_and_fail(spark):
    # made-up rows; "b\ufffd" stands for a value whose bytes were corrupted
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, 1.5), (3, "b�", None)], "id long, s string, d double")
    report = {(r.check_name, r.column_name): r.failures for r in C.count_row_checks(df, "t", [
        C.not_null("s"), C.in_range("d", 0, 1), C.encoding("s"), C.accepted_values("id", [1, 2, 3])]).collect()}
    assert report == {("not_null", "s"): 1, ("range", "d"): 1, ("encoding", "s"): 1, ("accepted_values", "id"): 0}


def test_row_checks_give_figures_of_the_same_pass(spark):
    df = spark.range(4)
    for rows, found in [(df, (1, 6)), (df.where("id > 9"), (0, None))]:
        assert [tuple(r) for r in C.count_row_checks(rows, "t", [C.in_range("id", 0, 2)], total=F.sum("id")).collect()] == [("t", "range", "id", *found)]


def test_duplicates_orphans_and_mismatches(spark):
    child = spark.createDataFrame([(1, "p1", "x"), (2, "p9", "y"), (3, None, "z"), (3, "p1", "w")],
                                  "id long, ref string, val string")
    parent = spark.createDataFrame([("p1", "x"), ("p2", "q")], "pid string, val string")
    assert [r.id for r in C.duplicate_groups(child, ["id"]).collect()] == [3]
    assert [r.ref for r in C.orphans(child, F.col("ref"), parent, F.col("pid")).collect()] == ["p9"]
    mism = C.property_mismatches(child, "ref", "val", parent, "pid", "val").collect()
    assert sorted((r.id, r.val, r.reference_value) for r in mism) == [(3, "w", "x")]


def test_status(spark):
    df = spark.createDataFrame([("t", "c", "x", 0), ("t", "c", "y", 2)], "table_name string, check_name string, column_name string, failures long")
    assert [r.status for r in C.with_status(df).orderBy("column_name").collect()] == ["pass", "fail"]


def test_encoding_catches_invalid_bytes(spark):
    # made-up value: the bytes 'a', 0xFF, 'b' are not valid UTF-8
    df = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("s"))
    assert df.where(C.has_encoding_error("s")).count() == 1


def test_shuffle_partitions_for():
    from larder.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600


def test_duplicates_are_grouped_only_after_the_shuffle(spark):
    plan = C.duplicate_groups(spark.range(9), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan[:plan.index("Exchange")] and "HashAggregate" not in plan[plan.index("Exchange"):]
