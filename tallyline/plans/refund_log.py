"""The log of refunds that staff paid and typed in by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.keys import normal_order_number, normal_sku
from tallyline.functions.quantities import truncate_quantity
from tallyline.functions.slips import is_one_slip, shortened_forms
from tallyline.operators.filters import status_filter
from tallyline.operators.joins import keys_present, materialised
from tallyline.sources import tables


def _with_codes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order numbers with the normal codes of their items."""
    return (items.select("order_id", normal_sku("sku").alias("code"))
            .join(orders.select("entity_id", "increment_id"), F.col("order_id") == F.col("entity_id"))
            .select("increment_id", "code"))


def unknown_refunds(refunds: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Refunds with an order number and code that no order has together."""
    typed = refunds.where("order_no is not null and sku is not null").select(
        "refund_id", "order_no", normal_order_number("order_no").alias("number"), normal_sku("sku").alias("code"))
    numbered = orders.select("entity_id", "increment_id", normal_order_number("increment_id").alias("number"))
    named = materialised(keys_present(numbered, typed, "number", "number"))
    known = _with_codes(named, keys_present(items, named, "order_id", "entity_id"))
    known = known.select(normal_order_number("increment_id").alias("number"), "code")
    return typed.join(known, ["number", "code"], "left_anti")


def number_forms(numbers: DataFrame, name: str) -> DataFrame:
    """The distinct order numbers of a one-column table with their shortened forms, the
    place left out as ``name``.

    A number is spelled in full (``<name>_full``) and without leading zeros
    (``<name>_short``); where both are the same text, its forms appear only once.
    """
    number, = numbers.columns
    full, short = F.trim(number), normal_order_number(number)

    def spelling(text: Column, is_full: bool, is_short: bool) -> Column:
        return F.struct(F.lit(is_full).alias(f"{name}_full"), F.lit(is_short).alias(f"{name}_short"), text.alias("text"))

    spellings = F.when(full == short, F.array(spelling(full, True, True))).otherwise(
        F.array(spelling(full, True, False), spelling(short, False, True)))
    return (numbers.distinct().select(number, F.inline(spellings))
            .select("*", F.explode(shortened_forms(F.col("text"))).alias(name)).drop("text")
            .withColumn("form", F.col(f"{name}.form")).withColumn(name, F.col(name).dropFields("form")))


def numbers_one_slip_apart(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct pairs of order numbers from two one-column tables that are one slip apart,
    both as they stand or both without leading zeros."""
    # Either spelling of a number only meets the same spelling of others.
    return (number_forms(typed, "one").join(number_forms(stored, "other"), "form")
            .where("one_full and other_full or one_short and other_short")
            .where(is_one_slip(F.col("form"), F.col("one"), F.col("other")))
            .select(*typed.columns, *stored.columns).distinct())


def mistyped_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled or closed orders that staff may have meant where a refund's order number is
    not known: one typing slip away, and with the same product.

    Numbers are compared as typed, without surrounding spaces, and once more without
    leading zeros on both sides.  ``candidates`` is the number of orders that a refund
    could mean.
    """
    orders, items = tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir)
    suspects = materialised(unknown_refunds(tables.read_table(spark, data_dir, "manual_refunds"), orders, items))
    cancelled = status_filter(orders)
    coded = items.withColumn("code", normal_sku("sku"))
    meant = _with_codes(cancelled, keys_present(coded, suspects, "code", "code"))
    near = (suspects.select("refund_id", "order_no", "code")
            .join(numbers_one_slip_apart(suspects.select("order_no"), cancelled.select("increment_id")), "order_no")
            .join(meant, ["increment_id", "code"])
            .select("refund_id", "order_no", F.col("increment_id").alias("store_order_id")).distinct())
    return near.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("refund_id")))


def refund_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What published reports asked to refund against what staff paid, for every order
    number and product in either.

    Numbers and products are compared in their normal forms.  A refund whose mistyped
    number can only mean one order counts for that order.  Reports, refunds and store
    items add their own measures to a shared row layout, which one aggregation sums, so
    that no source multiplies another.
    """
    published = tables.read_table(spark, data_dir, "published_lines").select(
        normal_order_number("order_id").alias("number"), normal_sku("sku").alias("code")).distinct()
    refunds = tables.read_table(spark, data_dir, "manual_refunds")
    meant = mistyped_refunds(spark, data_dir).where("candidates = 1").select("refund_id", "store_order_id")
    paid = refunds.join(meant, "refund_id", "left").withColumn("number", F.coalesce("store_order_id", "order_no"))
    orders = tables.store_orders(spark, data_dir).select("entity_id", normal_order_number("increment_id").alias("number"))
    asked = materialised(keys_present(orders, published, "number", "number"))
    items = (keys_present(tables.store_order_items(spark, data_dir), asked, "order_id", "entity_id")
             .join(asked, F.col("order_id") == F.col("entity_id")))

    def measures(rows: DataFrame, number: Column, code: Column, **given: Column) -> DataFrame:
        return rows.select(number.alias("order_id"), code.alias("sku"), *[
            F.coalesce(given.get(name, F.lit(0)), F.lit(0)).cast(kind).alias(name)
            for name, kind in (("published", "int"), ("units_due", "bigint"), ("refunds", "bigint"),
                               ("units_paid", "bigint"), ("amount_paid", "decimal(28,4)"))])

    sums = (measures(published, F.col("number"), F.col("code"), published=F.lit(1))
            .union(measures(items, F.col("number"), normal_sku("sku"), units_due=truncate_quantity("qty_ordered")))
            .union(measures(paid, normal_order_number("number"), normal_sku("sku"), refunds=F.lit(1),
                            units_paid=F.col("units"), amount_paid=F.col("amount")))
            .groupBy("order_id", "sku").agg(*[F.sum(name).alias(name) for name in (
                "published", "units_due", "refunds", "units_paid", "amount_paid")])
            .where("published > 0 or refunds > 0"))
    due = F.when(F.col("published") > 0, F.col("units_due")).otherwise(0)
    state = (F.when(F.col("published") == 0, "unasked").when(F.col("refunds") == 0, "unpaid")
             .when(F.col("units_paid") < due, "short").when(F.col("units_paid") > due, "excess").otherwise("settled"))
    return sums.select("order_id", "sku", state.alias("state"), due.alias("units_due"), "refunds", "units_paid",
                       F.col("amount_paid").cast("decimal(38,4)").alias("amount_paid"))
