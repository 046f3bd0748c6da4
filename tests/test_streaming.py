import shutil

from pyspark.sql import functions as F

from larder.operators.history import build_history
from larder.sources import store
from larder.sources.raw import read_raw
from larder.streaming.history_stream import maintain_history, read_ranged_history
from larder.streaming.streams import landing_stream
from tests.conftest import data_dir


def land_loads(spark, raw, folder, loads):
    """Each load becomes one Parquet file in the landing folder, as a loader would drop it."""
    for i, t in enumerate(loads):
        staged = folder.parent / f"staged-{t:%Y%m%d%H%M%S%f}-{i}"
        raw.where(F.col("uploaded_at") == t).coalesce(1).write.parquet(str(staged))
        part = next(staged.glob("part-*.parquet"))
        shutil.move(str(part), str(folder / f"load-{t:%Y%m%d%H%M%S%f}-{i}.parquet"))


def history_rows(df):
    return sorted(tuple(r) for r in df.select("order_id", "valid_from", "valid_to", "freight", "scd_id").collect())


def test_history_stream_in_pieces_equals_batch(spark, tmp_path):
    raw = read_raw(spark, data_dir("sf0.001"), "order_headers")
    loads = [r[0] for r in raw.select("uploaded_at").distinct().orderBy("uploaded_at").collect()]
    landing, state, ckpt = tmp_path / "landing", str(tmp_path / "state"), str(tmp_path / "ckpt")
    landing.mkdir()
    half = len(loads) // 2
    land_loads(spark, raw, landing, loads[:half])
    stream = landing_stream(spark, str(landing), raw.schema, max_files_per_trigger=25)
    maintain_history(stream, ["order_id"], state, ckpt, range_width=400)
    # the stream stops; more loads land, plus a repeat of an early load; it resumes from its checkpoint
    land_loads(spark, raw, landing, loads[half:] + loads[:1])
    stream = landing_stream(spark, str(landing), raw.schema, max_files_per_trigger=25)
    maintain_history(stream, ["order_id"], state, ckpt, range_width=400)
    expected = build_history(raw, ["order_id"])
    assert history_rows(read_ranged_history(spark, state)) == history_rows(expected)
    assert len(store.committed_versions(spark, state)) > 2


def fact_rows(df):
    cols = ["order_id", "product_id", "customer_id", "order_date", "date_of_first_order", "new_customer_bool",
            "total_amount_od", "total_amount_p", "category_name"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_sales_fact_stream_in_pieces_equals_batch(spark, tmp_path):
    from larder.plans.inputs import RawWarehouse
    from larder.streaming.line_streams import maintain_sales_fact, read_sales_fact

    folder = data_dir("sf0.001")
    w = RawWarehouse(spark, folder)
    raws = {t: read_raw(spark, folder, t) for t in ["order_details", "order_headers"]}
    present = {t: {r[0] for r in raws[t].select("uploaded_at").distinct().collect()} for t in raws}
    loads = sorted(present["order_details"] | present["order_headers"])
    landing = {t: tmp_path / f"landing-{t}" for t in raws}
    for path in landing.values():
        path.mkdir()
    out = str(tmp_path / "fact")
    cut = len(loads) * 2 // 3
    for part in [loads[:cut], loads[cut:]]:
        for t, raw in raws.items():
            land_loads(spark, raw, landing[t], [x for x in part if x in present[t]])
        streams = {t: landing_stream(spark, str(landing[t]), raws[t].schema, max_files_per_trigger=40)
                   for t in raws}
        maintain_sales_fact(streams["order_details"], streams["order_headers"], w.stg("products"),
                            w.stg("categories"), out)
    assert fact_rows(read_sales_fact(spark, out)) == fact_rows(w.fct_sales())


def test_moved_order_changes_the_first_dates_of_both_customers(spark, tmp_path):
    import datetime as dt

    from larder.plans.inputs import RawWarehouse
    from larder.streaming.line_streams import maintain_sales_fact, read_sales_fact

    folder = data_dir("sf0.001")
    w = RawWarehouse(spark, folder)
    lines, orders = read_raw(spark, folder, "order_details"), read_raw(spark, folder, "order_headers")
    dated = w.current("order_headers").where("customer_id is not null and order_date is not null").join(
        w.current("order_details").select("order_id").distinct(), "order_id")
    # The first order of the earliest customer goes to the customer whose first order came last.
    firsts = dated.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id")).alias("first")).orderBy("first").collect()
    old, new = firsts[0], firsts[-1]
    last = orders.agg(F.max("uploaded_at")).first()[0]
    moved = w.current("order_headers").where(F.col("order_id") == old["first"]["order_id"]).withColumns(
        {"customer_id": F.lit(new["customer_id"]), "uploaded_at": F.lit(last + dt.timedelta(days=7))}).select(orders.columns)
    landing = {name: str(tmp_path / name) for name in ("lines", "orders")}
    lines.write.parquet(landing["lines"])
    out = str(tmp_path / "fact")
    for part in (orders, moved):
        part.write.mode("append").parquet(landing["orders"])
        maintain_sales_fact(landing_stream(spark, landing["lines"], lines.schema), landing_stream(spark, landing["orders"], orders.schema),
                            w.stg("products"), w.stg("categories"), out)
    dates = {r[0]: r[1] for r in read_sales_fact(spark, out).select("customer_id", "date_of_first_order").distinct().collect()}
    assert dates[new["customer_id"]] == old["first"]["order_date"] < dates.get(old["customer_id"], dt.datetime.max)


def test_state_rewrites_only_touched_ranges(spark, tmp_path):
    import datetime as dt

    from larder.sources.raw import latest_rows
    from larder.streaming.line_streams import read_state, upsert_latest

    schema = "order_id long, product_id long, quantity long, uploaded_at timestamp_ntz"
    t1, t2 = dt.datetime(1996, 1, 1, 2), dt.datetime(1996, 1, 8, 2)
    first = spark.createDataFrame([(5, 1, 1, t1), (15, 1, 2, t1), (25, 1, 3, t1), (25, 2, 4, t1)], schema)
    second = spark.createDataFrame([(25, 1, 30, t2), (26, 9, 1, t2), (25, 1, 30, t2)], schema)
    root = str(tmp_path / "state")
    upsert_latest(root, first, ["order_id", "product_id"], width=10)
    upsert_latest(root, second, ["order_id", "product_id"], width=10)
    generations = store.committed_versions(spark, root)
    assert len(generations) == 2
    newest = store.latest_partition_paths(spark, root, "_range")
    assert sorted(k for k, v in newest.items() if v.startswith(generations[-1])) == ["2"]
    got = sorted(tuple(r) for r in read_state(spark, root, first.schema).collect())
    want = sorted(tuple(r) for r in latest_rows(first.unionByName(second), ["order_id", "product_id"]).collect())
    assert got == want


def test_lines_and_orders_that_arrive_together_are_joined_once(spark, tmp_path):
    from larder.sources.store import committed_versions
    from larder.streaming.line_streams import stream_sales_fact

    stream_sales_fact(spark, data_dir("sf0.001"), str(tmp_path))
    assert len(committed_versions(spark, f"{tmp_path}/state/sales")) == 1
