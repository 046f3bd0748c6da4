from pyspark.sql import functions as F

from larder.session import deal_evenly, keep_tasks_small, stored


def test_tasks_keep_their_size_when_the_rows_grow(spark):
    for n in (1, 900, 9000):
        dealt = deal_evenly(spark.range(n), "id", rows_per_task=100)
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n
        assert max(sizes) <= 200


def test_stored_rows_are_computed_once(spark):
    once = stored(spark.range(50).withColumn("drawn", F.rand()), "drawn")
    assert once.count() == 50
    assert once.exceptAll(once).count() == 0
    assert once.agg(F.sum("drawn")).first() == once.agg(F.sum("drawn")).first()


def test_larger_micro_batches_get_more_tasks(spark):
    stream = spark.newSession()
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep_tasks_small(stream.range(1000), rows_per_task=10)
    assert stream.conf.get("spark.sql.shuffle.partitions") == "100"
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == usual < 100
