"""Why an order's shipping details differ from the customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import plain_words
from larder.plans.inputs import RawWarehouse
from larder.plans.quality import SHIPPING_PAIRS, shipping_mismatch_rows
from larder.sources.raw import LOAD_COLUMN

TYPING_ERRORS = 2


def earlier_details(customers: DataFrame) -> DataFrame:
    """For every customer and attribute, the word lists (sorted) of all rows before the current one."""
    newest = customers.groupBy("customer_id").agg(F.max(LOAD_COLUMN).alias("newest"))
    older = customers.join(newest, "customer_id").where(F.col(LOAD_COLUMN) < F.col("newest"))
    details = F.array(*[F.struct(F.lit(c).alias("attribute"), F.sort_array(plain_words(c)).alias("words")) for _, c in SHIPPING_PAIRS])
    return older.select("customer_id", F.explode(details).alias("d")).where("d.words is not null").groupBy(
        "customer_id", "d.attribute").agg(F.collect_set("d.words").alias("earlier"))


def shipping_mismatch_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per mismatch between an order and its customer, with the first cause that holds.

    'format': the same words in any order.  'earlier record': the words of an older row
    of the customer.  'typo': up to two typing errors apart.  Else 'unexplained'.
    """
    w = RawWarehouse(spark, raw_dir)
    found = shipping_mismatch_rows(w).withColumns({"own": plain_words("value"), "theirs": plain_words("reference_value")})
    joined = found.join(earlier_details(w.raw("customers")), ["customer_id", "attribute"], "left")
    words = F.sort_array("own")
    apart = F.levenshtein(F.array_join("own", " "), F.array_join("theirs", " "), TYPING_ERRORS)  # -1 beyond the limit
    cause = (F.when(words == F.sort_array("theirs"), "format")
             .when(F.array_contains("earlier", words), "earlier record")
             .when(apart >= 0, "typo").otherwise("unexplained"))
    return joined.select("attribute", "order_id", "customer_id", cause.alias("cause"))
