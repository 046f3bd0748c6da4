"""Cases whose results were worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from larder.functions.money import line_amount
from larder.functions.phones import dialling_code
from larder.plans.history_reports import late_arriving_orders
from larder.sources import store
from larder.sources.raw import read_raw
from larder.streaming.streams import raw_stream, run_to_end
from tests.conftest import data_dir


@pytest.mark.parametrize(("price", "quantity", "discount", "amount"), [
    (0.00005, 1000, 0.0, "0.05"), (10.0, 2, 0.25, "15.00"), (10.0, 2, 15.0, "-280.00"),
    (0.125, 1, 0.0, "0.13"), (1e12, 1, 0.0, None), (2.0, 3, 150.0, None), (2.0, None, 0.0, None)])
def test_line_amounts(spark, price, quantity, discount, amount):
    row = spark.createDataFrame([(price, quantity, discount)], "p double, q bigint, d double").select(
        line_amount("p", "q", "d").alias("amount")).first()
    assert row["amount"] == (None if amount is None else Decimal(amount))


def test_an_order_is_late_from_the_first_instant_after_the_limit(spark, scratch):
    loads = {1: datetime(1997, 1, 15), 2: datetime(1997, 1, 15, 2), 3: datetime(1997, 1, 20), 4: datetime(1997, 1, 2)}
    raw = read_raw(spark, data_dir("sf0.001"), "order_headers")
    kinds = {f.name: f.dataType.simpleString() for f in raw.schema}
    rows = spark.createDataFrame([(k, datetime(1997, 1, 1), at) for k, at in loads.items()] + [(4, datetime(1997, 1, 1), datetime(1998, 1, 1))],
                                 "order_id bigint, order_date timestamp_ntz, uploaded_at timestamp_ntz")
    rows.selectExpr(*[c if c in rows.columns else f"cast(null as {kind}) {c}" for c, kind in kinds.items()]).write.parquet(
        f"{scratch}/order_headers.parquet")
    assert {r["order_id"]: r["days_late"] for r in late_arriving_orders(spark, scratch).collect()} == {2: 14, 3: 19}


def test_a_table_streams_alike_as_file_and_as_folder(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "order_headers")
    raw.repartition(5).write.parquet(f"{scratch}/raw/order_headers.parquet")
    counts = []
    for n, folder in enumerate((data_dir("sf0.001"), f"{scratch}/raw")):
        found = []
        run_to_end(raw_stream(spark, folder, "order_headers").writeStream.foreachBatch(
            lambda batch, _, found=found: found.append(batch.count())), f"{scratch}/progress-{n}")
        counts.append(sum(found))
    assert counts == [raw.count()] * 2


def test_partitions_are_written_as_few_files(spark, scratch):
    rows = spark.range(20_000).selectExpr("id", "id div 1000 as part").repartition(16, "id")
    path = store.publish_partitions(rows, f"{scratch}/ranges", "part", ["id"])
    assert len(spark.read.parquet(path).inputFiles()) <= 20 + 16
    assert store.read_latest_partitions(spark, f"{scratch}/ranges", "part").count() == 20_000


@pytest.mark.parametrize(("country", "code"), [
    ("Hong Kong", "852"), (" puerto rico", "1"), ("Myanmar (Burma)", "95"), ("UK", "44"), ("Atlantis", None), (None, None)])
def test_dialling_codes(spark, country, code):
    assert spark.createDataFrame([(country,)], "c string").select(dialling_code("c")).first()[0] == code
