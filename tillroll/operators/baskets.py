"""Receipts as item sets, and the pair and set counts built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECEIPT_KEY = ["check_num", "sales_date", "store_id"]

# Items of a basket up to which all its pairs are listed, rare items included.
LONG_BASKET = 50

# Rows of products or frequent pairs up to which every task gets them all.
BROADCAST_ROWS = 100_000


def receipt_baskets(sales: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per receipt with its distinct non-null products, sorted.

    ``collect_set`` runs partially before the shuffle, and a basket holds at
    most one entry per distinct product, however many lines the receipt has.
    Receipts whose lines all lack a product get an empty basket.
    """
    key = key or RECEIPT_KEY
    return sales.groupBy(*key).agg(F.sort_array(F.collect_set("good_name")).alias("items"))


def item_pairs(items: Column) -> Column:
    """All pairs ``(a, b)`` with ``a < b`` from a sorted array of distinct items.

    Only call on arrays of at least two elements.
    """
    n = F.size(items)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(
                F.slice(items, i + 2, n),
                lambda b: F.struct(items[i].alias("product_a"), b.alias("product_b")),
            ),
        )
    )


def pair_counts(baskets: DataFrame, min_receipts: int) -> DataFrame:
    """Receipts holding both products, for every pair seen at least ``min_receipts`` times.

    Pairs are emitted per basket (bounded by its distinct products) and
    counted with a partial aggregate, so no receipt is ever joined to itself.
    """
    pairs = baskets.where(F.size("items") >= 2).select(F.explode(item_pairs(F.col("items"))).alias("p"))
    return (
        pairs.groupBy(F.col("p.product_a").alias("product_a"), F.col("p.product_b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("n_receipts"))
        .where(F.col("n_receipts") >= min_receipts)
    )


def without_rare_items(baskets: DataFrame, frequent: DataFrame, longest: int = LONG_BASKET) -> DataFrame:
    """Baskets of more than ``longest`` items reduced to those in ``frequent`` (``item``), so that their pairs stay few."""
    listed = frequent.agg(F.collect_list("item").alias("listed"))  # one row
    long = baskets.where(F.size("items") > longest).crossJoin(F.broadcast(listed))
    return baskets.where(F.size("items") <= longest).unionByName(long.select(F.array_intersect("items", "listed").alias("items")))


def pairs_held(baskets: DataFrame, *keep: str) -> DataFrame:
    """(``keep``, a, b): one row for every pair in every basket, ``a`` before ``b``; no basket's pairs are held at once."""
    first = baskets.where(F.size("items") >= 2).select(*keep, "items", F.posexplode("items").alias("at", "a"))
    return first.where(F.col("at") < F.size("items") - 1).select(
        *keep, "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b")
    )


def stored_for_joins(rows: DataFrame, size: Column | None = None) -> DataFrame:
    """``rows``, stored; every task gets them all if they are few.  ``size`` says for how many a row counts."""
    rows = rows.checkpoint()
    total = rows.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_ROWS else rows


def baskets_of_linked_items(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """What can hold a frequent set of three or more: an item of a basket, then all later ones that are in frequent ``pairs`` (a, b) with it.

    In a frequent set every two items are a frequent pair.  So each basket
    that holds the set gives one row that starts with the set's first item and
    holds the others.  Rows of fewer than three items are left out.
    """
    linked = pairs.groupBy("a").agg(F.collect_set("b").alias("linked")).where(F.size("linked") >= 2)
    first = baskets.where(F.size("items") >= 3).select("items", F.posexplode("items").alias("at", "a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (
        first.where(F.col("at") < F.size("items") - 2)
        .join(stored_for_joins(linked, F.size("linked")), "a")
        .select("a", F.array_intersect(later, "linked").alias("others"))
        .where(F.size("others") >= 2)
        .select(F.concat(F.array("a"), "others").alias("items"))
    )


def item_counts(baskets: DataFrame) -> DataFrame:
    """Receipts holding each product."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_item")
    )
