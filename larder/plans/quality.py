"""Declared data-quality checks on the current raw tables and on the marts, and the
listings behind them (null keys, duplicates, orphans, ranges, mismatches, encoding).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import line_amount
from larder.operators import checks as C
from larder.operators.calendar import month_start, months_between_starts
from larder.plans.inputs import RawWarehouse
from larder.sources.raw import LOAD_COLUMN, RAW_TABLES, TABLE_KEYS, key_text

# Columns that must be present on every current row.
REQUIRED_COLUMNS = {
    "categories": ["category_id", "category_name"],
    "customers": ["customer_id", "company_name", "contact_name"],
    "employees": ["employee_id", "address", "city", "postal_code", "country"],
    "order_details": ["order_id", "product_id", "unit_price", "quantity", "discount"],
    "order_headers": ["order_id", "customer_id", "employee_id", "required_date", "ship_via",
                      "ship_country"],
    "products": ["product_id", "product_name", "category_id", "discontinued"],
    "shippers": ["shipper_id"],
}

# Text columns that must not hold the Unicode replacement character.
ENCODED_COLUMNS = {
    "customers": ["company_name", "contact_name"],
    "employees": ["first_name", "last_name", "address", "city", "region"],
    "order_headers": ["ship_name", "ship_address", "ship_city", "ship_region"],
    "products": ["product_name"],
    "shippers": ["company_name"],
}

# Declared ranges, bounds included; dates compare as calendar dates.
DATE_RANGES = {
    "employees": {"birth_date": ("1920-01-01", "1982-01-01"),
                  "hire_date": ("1938-01-01", "2000-01-01")},
    "order_headers": {"order_date": ("1990-01-01", "1999-12-31"),
                      "required_date": ("1990-01-01", "1999-12-31"),
                      "shipped_date": ("1990-01-01", "1999-12-31")},
}
NUMBER_RANGES = {"order_details": {"discount": (0, 1)}}
ACCEPTED_VALUES = {"products": {"discontinued": [0, 1]}}

# Foreign keys: (child table, child column, parent table, parent column).  The
# manager reference is text and is compared with the employee id as text.
RELATIONSHIPS = [
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("products", "category_id", "categories", "category_id"),
    ("employees", "reports_to", "employees", "employee_id"),
]

# Shipping fields copied from the customer record: (order column, customer column).
SHIPPING_PAIRS = [
    ("ship_name", "company_name"),
    ("ship_address", "address"),
    ("ship_city", "city"),
    ("ship_region", "region"),
    ("ship_postal_code", "postal_code"),
    ("ship_country", "country"),
]


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def row_checks(table: str) -> list[C.RowCheck]:
    out = [C.not_null(c) for c in REQUIRED_COLUMNS.get(table, [])]
    for col, (lo, hi) in DATE_RANGES.get(table, {}).items():
        out.append(C.in_range(col, _d(lo), _d(hi), as_date=True))
    for col, (lo, hi) in NUMBER_RANGES.get(table, {}).items():
        out.append(C.in_range(col, lo, hi))
    for col, values in ACCEPTED_VALUES.get(table, {}).items():
        out.append(C.accepted_values(col, values))
    if table == "order_headers":
        out.append(C.expression("expression", "required_date",
                                F.col("required_date") >= F.col("order_date")))
        out.append(C.expression("expression", "shipped_date",
                                F.col("shipped_date") >= F.col("order_date")))
    out += [C.encoding(c) for c in ENCODED_COLUMNS.get(table, [])]
    return out


def orphan_rows(w: RawWarehouse) -> DataFrame:
    """Every current child row whose non-null reference matches no current parent."""
    frames = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        pc = F.col(pcol).cast("string") if child == "employees" else F.col(pcol)
        found = C.orphans(w.current(child), F.col(ccol), w.current(parent), pc)
        frames.append(found.select(
            F.lit(f"{child}.{ccol}").alias("relationship"),
            key_text(child).alias("child_key"),
            F.col("_ref").cast("string").alias("missing_value"),
        ))
    return C.union_all(frames)


def source_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure count and status of every declared source check on the current raw tables."""
    return source_checks(RawWarehouse(spark, raw_dir, reuse=True, enough_tasks=True))


# Copied attributes checked against the parent: (child table, child column,
# parent table, parent column), joined on the relationship to that parent.
PROPERTY_PAIRS = [("order_details", "unit_price", "products", "unit_price")] + [
    ("order_headers", ocol, "customers", ccol) for ocol, ccol in SHIPPING_PAIRS]


def table_checks(w: RawWarehouse, table: str) -> DataFrame:
    """Every per-row rule of one table in a single pass, parents joined once each.

    Each parent's current rows are unique per key, so the left joins keep one
    row per child row; a missing parent makes its comparisons null, and a
    null comparison passes.
    """
    df = w.current(table)
    rules = row_checks(table)
    for i, (child, ccol, parent, pcol) in enumerate(r for r in RELATIONSHIPS if r[0] == table):
        key = F.col(pcol).cast("string") if child == "employees" else F.col(pcol)
        copied = [(oc, pc) for t, oc, pt, pc in PROPERTY_PAIRS if t == table and pt == parent]
        parent_rows = w.current(parent).select(key.alias(f"_k{i}"), *[F.col(pc).alias(f"_p{i}_{pc}") for _, pc in copied])
        df = df.join(parent_rows, F.col(ccol) == F.col(f"_k{i}"), "left")
        rules.append(C.RowCheck("relationships", ccol, F.col(ccol).isNotNull() & F.col(f"_k{i}").isNull()))
        rules += [C.RowCheck("property_matches", oc, F.col(oc) != F.col(f"_p{i}_{pc}")) for oc, pc in copied]
    return C.count_row_checks(df, table, rules)


def source_checks(w: RawWarehouse) -> DataFrame:
    """All declared source checks over the current rows that ``w`` provides."""
    frames = [table_checks(w, table) for table in RAW_TABLES]
    for table in RAW_TABLES:
        keys = TABLE_KEYS[table]
        name = "unique" if len(keys) == 1 else "unique_combination"
        dupes = C.duplicate_groups(w.current(table), keys, skip_nulls=True)
        frames.append(C.single_count(dupes, table, name, ", ".join(keys)))
    return C.with_status(C.union_all(frames))


def mart_checks(fct: DataFrame, dim: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Failure counts of the declared checks on the three marts."""
    frames = [C.count_row_checks(cohorts, "dim_monthly_cohorts", [
        C.not_null("cohort_month"), C.not_null("cohort_country"), C.not_null("customer_count"),
        C.not_null("total_cohort_amount_od"), C.not_null("total_cohort_amount_p"),
        C.RowCheck("count_matches_array", "customer_count",
                   F.col("customer_count") != F.coalesce(F.size("customer_ids"), F.lit(0))),
    ])]
    frames.append(C.single_count(
        C.duplicate_groups(cohorts, ["cohort_month", "cohort_country"], skip_nulls=False),
        "dim_monthly_cohorts", "unique_combination", "cohort_month, cohort_country"))

    fact_checks = []
    for suffix, price in [("od", "unit_price_orderdetails"), ("p", "unit_price_products")]:
        amount = F.col(f"total_amount_{suffix}")
        fact_checks.append(C.RowCheck("positive", f"total_amount_{suffix}", amount <= 0))
        fact_checks.append(C.RowCheck("recomputed", f"total_amount_{suffix}",
                                      amount != line_amount(price, "quantity", "discount")))
    # One pass per mart gives every whole-table figure; the fact's lines are checked in the same one.
    checked = C.count_row_checks(
        fct, "fct_sales", fact_checks,
        od=F.coalesce(F.sum("total_amount_od"), F.lit(0)), p=F.coalesce(F.sum("total_amount_p"), F.lit(0)),
        lo=F.min(month_start("order_date")), hi=F.max(month_start("order_date"))).collect()
    f = checked[0]
    d = dim.agg(F.count_distinct("country").alias("countries"),
                F.count_if(F.col("date_of_first_order").isNotNull()).alias("acquired")).first()
    c = cohorts.agg(F.coalesce(F.sum("customer_count"), F.lit(0)).alias("members"),
                    F.coalesce(F.sum("total_cohort_amount_od"), F.lit(0)).alias("od"),
                    F.coalesce(F.sum("total_cohort_amount_p"), F.lit(0)).alias("p"),
                    F.count_if(F.col("cohort_country").isNotNull()).alias("rows")).first()
    months = 0 if f["lo"] is None else (f["hi"].year - f["lo"].year) * 12 + f["hi"].month - f["lo"].month + 1
    whole = [
        ("sum_matches_rows", "customer_count", c["members"] != d["acquired"]),
        ("row_count", "cohort_country", d["countries"] * months != c["rows"]),
        ("aggregates_match", "total_cohort_amount_od", c["od"] != f["od"]),
        ("aggregates_match", "total_cohort_amount_p", c["p"] != f["p"]),
    ]
    frames.append(fct.sparkSession.createDataFrame(
        [("dim_monthly_cohorts", name, col, int(differs)) for name, col, differs in whole]
        + [(r.table_name, r.check_name, r.column_name, r.failures) for r in checked],
        "table_name string, check_name string, column_name string, failures bigint"))
    return C.with_status(C.union_all(frames))


def expected_grid_rows(dim: DataFrame, fct: DataFrame):
    """Distinct non-null customer countries times calendar months spanned by fact orders."""
    countries = dim.select(F.count_distinct("country")).scalar()
    months = fct.select(month_start("order_date").alias("_m")).select(
        (months_between_starts(F.max("_m"), F.min("_m")) + 1).cast("bigint")).scalar()
    return (countries * F.coalesce(months, F.lit(0))).cast("bigint")


def actual_grid_rows(cohorts: DataFrame):
    return cohorts.where(F.col("cohort_country").isNotNull()).select(F.count(F.lit(1))).scalar()


def mart_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    # the marts are read by many checks; the raw tables only once or twice
    w = RawWarehouse(spark, raw_dir, reuse={"fct_sales", "dim_customer", "dim_monthly_cohorts:True"})
    return mart_checks(w.fct_sales(), w.dim_customer(), w.dim_monthly_cohorts())


def cohort_grid_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row when the cohort grid's size differs from countries x months, none otherwise."""
    w = RawWarehouse(spark, raw_dir, reuse={"fct_sales", "dim_customer"})
    exp, act = expected_grid_rows(w.dim_customer(), w.fct_sales()), actual_grid_rows(w.dim_monthly_cohorts(with_member_ids=False))
    return (spark.range(1)
            .select(exp.alias("expected_rows"), act.alias("actual_rows"))
            .where(F.col("expected_rows") != F.col("actual_rows")))


def null_required_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per current row and required column that is null."""
    w = RawWarehouse(spark, raw_dir)
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        keys = TABLE_KEYS[table]
        key_null = F.lit(False)
        for k in keys:
            key_null = key_null | F.col(k).isNull()
        names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        frames.append(w.current(table).select(
            F.lit(table).alias("table_name"),
            F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"),
            F.when(key_null, F.lit(None).cast("string")).otherwise(key_text(table)).alias("row_key"),
        ))
    return C.union_all(frames)


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys that occur more than once within one load of a raw table."""
    w = RawWarehouse(spark, raw_dir)
    frames = []
    for table in RAW_TABLES:
        keys = TABLE_KEYS[table]
        raw = w.raw(table)
        for k in keys:
            raw = raw.where(F.col(k).isNotNull())
        frames.append(C.duplicate_groups(raw, [*keys, LOAD_COLUMN]).select(
            F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
            LOAD_COLUMN, "occurrences"))
    return C.union_all(frames)


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orphan_rows(RawWarehouse(spark, raw_dir))


def _value_text(col: str, kind: str):
    if kind == "timestamp":
        return F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
    if kind == "fraction":  # never in scientific notation; a few digits more than any double needs near 1
        plain = F.col(col).try_cast("decimal(38,18)").cast("string")
        return F.coalesce(F.regexp_replace(plain, r"(\.\d+?)0*$", "$1"), F.col(col).cast("string"))
    return F.col(col).cast("string")


def out_of_range_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current values outside their declared ranges, one row per row and column."""
    w = RawWarehouse(spark, raw_dir)
    specs = []
    for table, cols in DATE_RANGES.items():
        for col, (lo, hi) in cols.items():
            specs.append((table, col, "timestamp",
                          ~F.col(col).cast("date").between(F.lit(_d(lo)), F.lit(_d(hi)))))
    for table, cols in NUMBER_RANGES.items():
        for col, (lo, hi) in cols.items():
            specs.append((table, col, "fraction", ~F.col(col).between(lo, hi)))
    for table, cols in ACCEPTED_VALUES.items():
        for col, values in cols.items():
            specs.append((table, col, "number", ~F.col(col).isin(values)))
    frames = []
    for table in sorted({s[0] for s in specs}):
        mine = [s for s in specs if s[0] == table]
        entries = F.array(*[
            F.when(violation, F.struct(F.lit(col).alias("column_name"), _value_text(col, kind).alias("value")))
            for _, col, kind, violation in mine
        ])
        frames.append(w.current(table).select(
            F.lit(table).alias("table_name"), key_text(table).alias("row_key"),
            F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("_v"),
        ).select("table_name", "_v.column_name", "row_key", "_v.value"))
    return C.union_all(frames)


def order_date_sequence_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = RawWarehouse(spark, raw_dir).current("order_headers")
    rules = F.array(
        F.when(F.col("required_date") < F.col("order_date"),
               F.struct(F.lit("required_before_order").alias("rule"), F.col("required_date").alias("offending_date"))),
        F.when(F.col("shipped_date") < F.col("order_date"),
               F.struct(F.lit("shipped_before_order").alias("rule"), F.col("shipped_date").alias("offending_date"))),
    )
    return orders.select("order_id", "order_date", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("_r")) \
        .select("order_id", "_r.rule", "order_date", "_r.offending_date")


def price_mismatch_rows(w: RawWarehouse) -> DataFrame:
    found = C.property_mismatches(w.current("order_details"), "product_id", "unit_price",
                                  w.current("products"), "product_id", "unit_price")
    return found.select("order_id", "product_id", F.col("unit_price").alias("line_unit_price"),
                        F.col("reference_value").alias("catalogue_unit_price"))


def order_price_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current lines whose price differs from the current catalogue price of their product."""
    return price_mismatch_rows(RawWarehouse(spark, raw_dir))


def shipping_mismatch_rows(w: RawWarehouse) -> DataFrame:
    orders = w.current("order_headers").select("order_id", "customer_id", *[o for o, _ in SHIPPING_PAIRS])
    customers = w.current("customers").select(
        F.col("customer_id").alias("_cid"), *[F.col(c).alias(f"_ref_{c}") for _, c in SHIPPING_PAIRS])
    joined = orders.join(customers, F.col("customer_id") == F.col("_cid"), "inner")
    pairs = F.array(*[
        F.when(F.col(o) != F.col(f"_ref_{c}"),
               F.struct(F.lit(c).alias("attribute"), F.col(o).alias("value"),
                        F.col(f"_ref_{c}").alias("reference_value")))
        for o, c in SHIPPING_PAIRS
    ])
    return joined.select("order_id", "customer_id", F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("_m")) \
        .select("_m.attribute", "order_id", "customer_id", "_m.value", "_m.reference_value")


def shipping_address_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current orders whose shipping fields differ from the current customer record."""
    return shipping_mismatch_rows(RawWarehouse(spark, raw_dir, enough_tasks=True))


def mismatch_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Affected rows and distinct entities per mismatched attribute."""
    w = RawWarehouse(spark, raw_dir)
    ship = shipping_mismatch_rows(w).groupBy("attribute").agg(
        F.count(F.lit(1)).alias("mismatched_rows"), F.count_distinct("customer_id").alias("distinct_entities"))
    price = price_mismatch_rows(w).agg(
        F.count(F.lit(1)).alias("mismatched_rows"), F.count_distinct("product_id").alias("distinct_entities")
    ).where(F.col("mismatched_rows") > 0).select(F.lit("unit_price").alias("attribute"), "mismatched_rows",
                                                 "distinct_entities")
    return ship.unionByName(price)


def encoding_errors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values holding U+FFFD in the declared text columns, one row per row and column."""
    w = RawWarehouse(spark, raw_dir)
    frames = []
    for table, cols in ENCODED_COLUMNS.items():
        entries = F.array(*[
            F.when(C.has_encoding_error(c),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for c in cols
        ])
        frames.append(w.current(table).select(
            F.lit(table).alias("table_name"), key_text(table).alias("row_key"),
            F.explode(F.filter(entries, lambda x: x.isNotNull())).alias("_e"),
        ).select("table_name", "_e.column_name", "row_key", "_e.value"))
    return C.union_all(frames)


def fact_amount_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact amounts that are not positive or differ from their exact recomputation."""
    fct = RawWarehouse(spark, raw_dir).fct_sales()
    entries = []
    for suffix, price in [("od", "unit_price_orderdetails"), ("p", "unit_price_products")]:
        amount = F.col(f"total_amount_{suffix}")
        bad = (amount <= 0) | (amount != line_amount(price, "quantity", "discount"))
        entries.append(F.when(bad, F.struct(F.lit(f"total_amount_{suffix}").alias("amount_column"),
                                            amount.alias("amount"))))
    return fct.select("order_id", "product_id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("_a")) \
        .select("order_id", "product_id", "_a.amount_column", "_a.amount")


def load_volume_by_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct keys and exact repeats per table and load."""
    w = RawWarehouse(spark, raw_dir)
    frames = []
    for table in RAW_TABLES:
        raw = w.raw(table)
        keys = TABLE_KEYS[table]
        distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(distinct_rows.groupBy(LOAD_COLUMN).agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count_distinct(*keys).alias("distinct_keys"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        ).select(F.lit(table).alias("table_name"), LOAD_COLUMN, "row_count", "distinct_keys",
                 (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows")))
    return C.union_all(frames)
