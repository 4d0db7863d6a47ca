"""Basket analysis: which products share receipts, and the revenue that follows.

The two-product split reads the fact once.  Lines are first aggregated per
receipt number and period, then per receipt number with the list of its
periods (at most one entry per period, so a receipt number reused across
millions of lines still folds into a bounded row), then per period.  No
window runs over raw lines and no receipt is joined to itself.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import money_sum
from tillroll.operators.baskets import (
    RECEIPT_KEY,
    baskets_of_linked_items,
    item_counts,
    pair_counts,
    pairs_held,
    receipt_baskets,
    stored_for_joins,
    without_rare_items,
)
from tillroll.operators.graph import connected_components
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.tables import read_table

# Default product pair of the basket reports (compared exactly, case and blanks included).
PRODUCT_A = "Sugar Peanmi 900 ml"
PRODUCT_B = "Honey Миборск 1 л"

_MONEY = "decimal(28,2)"


def _basket_split(
    sales: DataFrame, product_a: str, product_b: str, periods: list[str], as_written: bool
) -> DataFrame:
    name = F.col("good_name")
    is_a = name == product_a
    is_b = name == product_b
    is_other = name.isNotNull() & ~is_a & ~is_b
    period_cols = {"sales_year": F.year("sales_date"), "month": F.month("sales_date")}
    per_period = sales.groupBy("check_num", *[period_cols[p].alias(p) for p in periods]).agg(
        money_sum(F.when(is_a, F.col("s_sum"))).alias("a_sum"),
        F.count_if(is_a).alias("a_lines"),
        money_sum(F.when(is_b, F.col("s_sum"))).alias("b_sum"),
        F.count_if(is_b).alias("b_lines"),
        money_sum(F.when(is_other, F.col("s_sum"))).alias("other_sum"),
    )
    per_receipt = per_period.groupBy("check_num").agg(
        F.sum("a_lines").alias("n_a"),
        F.sum("b_lines").alias("n_b"),
        F.sum("b_sum").alias("receipt_b_sum"),
        F.collect_list(F.struct(*periods, "a_sum", "a_lines", "b_sum", "other_sum")).alias("parts"),
    )
    parts = per_receipt.select("n_a", "n_b", "receipt_b_sum", F.explode("parts").alias("p")).select(
        "n_a", "n_b", "receipt_b_sum", "p.*"
    )
    has_a, has_b = F.col("n_a") > 0, F.col("n_b") > 0
    a_sum, b_sum = F.col("a_sum"), F.col("b_sum")
    aggs = [
        F.sum(F.when(has_a & ~has_b, a_sum)).alias("only_a_sum"),
        F.sum(F.when(has_b & ~has_a, b_sum)).alias("only_b_sum"),
        F.sum(F.when(~has_a & ~has_b, F.col("other_sum"))).alias("without_both"),
    ]
    if as_written:
        # Over all pairs of an A line and a B line, dated by the A line: each
        # A amount counts once per B line, each B amount once per A line.
        aggs += [
            F.sum(F.when(has_b, a_sum * F.col("n_b"))).alias("pair_a"),
            F.sum(F.when(has_b & (F.col("a_lines") > 0), F.col("receipt_b_sum") * F.col("a_lines"))).alias(
                "pair_b"
            ),
        ]
    else:
        aggs += [
            F.sum(F.when(has_a & has_b, a_sum)).alias("both_a"),
            F.sum(F.when(has_a & has_b, b_sum)).alias("both_b"),
        ]
    by_period = parts.groupBy(*periods).agg(*aggs)
    if as_written:
        sold_both = F.coalesce(F.col("pair_a") + F.col("pair_b"), F.lit(0))
    else:
        sold_both = F.coalesce(F.col("both_a"), F.lit(0)) + F.coalesce(F.col("both_b"), F.lit(0))
    return by_period.select(
        *periods,
        sold_both.cast(_MONEY).alias("sold_both"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(_MONEY).alias(c) for c in ("only_a_sum", "only_b_sum", "without_both")],
    )


def _zero_filled(spine: DataFrame, split: DataFrame, keys: list[str]) -> DataFrame:
    cols = ["sold_both", "only_a_sum", "only_b_sum", "without_both"]
    return spine.join(split, keys, "left").select(
        *keys, *[F.coalesce(F.col(c), F.lit(0).cast(_MONEY)).alias(c) for c in cols]
    )


def basket_split_by_month(
    sales: DataFrame, product_a: str = PRODUCT_A, product_b: str = PRODUCT_B, as_written: bool = False
) -> DataFrame:
    """Revenue per calendar month by whether a receipt holds both, one or neither product.

    A receipt is all lines sharing a receipt number.  ``sold_both`` counts
    the A and B lines of receipts holding both, each line once in its own
    month; with ``as_written`` it weights amounts by pairs instead.  Months of
    all years merge; the result always has the twelve months.
    """
    split = _basket_split(sales, product_a, product_b, ["month"], as_written)
    spine = sales.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return _zero_filled(spine, split, ["month"]).orderBy("month")


def basket_split_by_year_month(
    sales: DataFrame, product_a: str = PRODUCT_A, product_b: str = PRODUCT_B
) -> DataFrame:
    """The basket split per year and month, every month of every year in the data."""
    split = _basket_split(sales, product_a, product_b, ["sales_year", "month"], False)
    bounds = sales.agg(F.min(F.year("sales_date")).alias("lo"), F.max(F.year("sales_date")).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("sales_year")
    ).select("sales_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return _zero_filled(spine, split, ["sales_year", "month"]).orderBy("sales_year", "month")


def receipt_product_pairs(
    sales: DataFrame, product_a: str = PRODUCT_A, product_b: str = PRODUCT_B
) -> DataFrame:
    """Every pair of an A line and a B line sharing a receipt number."""
    a = sales.where(F.col("good_name") == product_a).select(
        "check_num", F.col("sales_date").alias("a_date"), F.col("store_id").alias("a_store_id"),
        F.col("s_sum").alias("a_sum"),
    )
    b = sales.where(F.col("good_name") == product_b).select(
        "check_num", F.col("sales_date").alias("b_date"), F.col("store_id").alias("b_store_id"),
        F.col("s_sum").alias("b_sum"),
    )
    return a.join(b, "check_num")


def lines_only_product(
    sales: DataFrame, keep: str = PRODUCT_A, exclude: str = PRODUCT_B
) -> DataFrame:
    """Lines of ``keep`` in receipts (by number) holding no line of ``exclude``."""
    excluded = sales.where(F.col("good_name") == exclude).select("check_num").distinct()
    return sales.where(F.col("good_name") == keep).join(excluded, "check_num", "left_anti").select(
        *sales.columns
    )


def lines_without_products(sales: DataFrame, items: tuple[str, ...] = (PRODUCT_A, PRODUCT_B)) -> DataFrame:
    """Lines with a product, of receipts (by number) holding none of ``items``."""
    listed = F.col("good_name").isin(*items)
    holding = sales.where(listed).select("check_num").distinct()
    kept = sales.where(F.col("good_name").isNotNull() & ~listed)
    return kept.join(holding, "check_num", "left_anti").select(*sales.columns)


def product_pair_co_occurrence(sales: DataFrame, min_receipts: int = 20) -> DataFrame:
    """Receipts holding both products of a pair, with support and confidences.

    The baskets (one row per receipt) feed the receipt count, the product
    counts and the pair counts; they are checkpointed so the fact is scanned
    and grouped once.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = receipt_baskets(sales).checkpoint()
    n_receipts = baskets.count()
    counts = item_counts(baskets)
    pairs = pair_counts(baskets, min_receipts)
    ca = counts.select(F.col("item").alias("product_a"), F.col("n_item").alias("n_a"))
    cb = counts.select(F.col("item").alias("product_b"), F.col("n_item").alias("n_b"))
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select(
            "product_a",
            "product_b",
            "n_receipts",
            (F.col("n_receipts") / F.lit(n_receipts)).alias("support"),
            (F.col("n_receipts") / F.col("n_a")).alias("confidence_ab"),
            (F.col("n_receipts") / F.col("n_b")).alias("confidence_ba"),
        )
    )


def frequent_product_sets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """All product sets held by at least ``min_support`` of receipts, any size.

    Single products and pairs are counted directly.  Larger sets come from
    Spark ML's parallel FP-Growth, over the pairs that a product forms with
    later ones of its receipt: pairs with the same first product make a larger
    set.  Products are numbers until the sets are found, the rarest first, so
    that few products have many later ones.  Receipts without products count
    in N.  What is read several times is checkpointed.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    names = sales.where(F.col("good_name").isNotNull()).groupBy("good_name").count().orderBy("count")
    names = stored_for_joins(names.select("good_name", F.monotonically_increasing_id().alias("item")))
    numbered = sales.join(names, "good_name", "left").select(*RECEIPT_KEY, F.col("item").alias("good_name"))
    baskets = receipt_baskets(numbered).select("items").checkpoint()
    n_receipts = baskets.count()
    least = math.ceil(min_support * n_receipts)
    singles = item_counts(baskets).where(F.col("n_item") >= least).checkpoint()
    baskets = without_rare_items(baskets, singles)
    pairs = stored_for_joins(pairs_held(baskets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least))
    sets = singles.select(F.array("item").alias("items"), F.col("n_item").alias("freq")).unionByName(
        pairs.select(F.array("a", "b").alias("items"), "freq")
    )
    linked = baskets_of_linked_items(baskets, pairs)
    others = F.slice("items", 2, F.size("items"))
    linked = linked.select(F.transform(others, lambda b: F.struct(F.col("items")[0].alias("a"), b.alias("b"))).alias("items")).checkpoint()
    n_linked = linked.count()
    if n_linked >= max(least, 1):
        # Half a receipt less, so that rounding can't raise the least count.
        model = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0) / n_linked, minConfidence=1.0).fit(linked)
        larger = model.freqItemsets.where(F.size("items") >= 2)
        sets = sets.unionByName(larger.select(F.concat(F.array(F.col("items")[0]["a"]), F.col("items")["b"]).alias("items"), "freq"))
    named = sets.select("items", "freq", F.explode("items").alias("item")).join(names, "item")
    return (
        named.groupBy("items", "freq").agg(F.array_sort(F.collect_list("good_name")).alias("named"))
        .select(
            F.col("named").alias("items"),
            F.size("named").alias("size"),
            F.col("freq").alias("n_receipts"),
            (F.col("freq") / F.lit(n_receipts)).alias("support"),
        )
        .checkpoint()
    )


def association_rules(
    sales: DataFrame, min_support: float = 0.001, min_confidence: float = 0.2
) -> DataFrame:
    """Rules 'a receipt with the antecedent also holds the consequent'.

    Built from the frequent sets: every frequent set of two or more products
    with one product taken out as the consequent; the antecedent is frequent
    too, so its count is found by an equi-join on the sorted item array.
    """
    sets = frequent_product_sets(sales, min_support).select("items", "n_receipts", "support")
    rules = sets.where(F.size("items") >= 2).select(
        "items", "n_receipts", "support", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_except("items", F.array("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("n_receipts").alias("n_ante"))
    single = sets.where(F.size("items") == 1).select(
        F.col("items").getItem(0).alias("consequent"), F.col("support").alias("cons_support")
    )
    scored = rules.join(ante, "antecedent").join(single, "consequent").withColumn(
        "confidence", F.col("n_receipts") / F.col("n_ante")
    )
    return scored.where(F.col("confidence") >= min_confidence).select(
        "antecedent",
        "consequent",
        "n_receipts",
        "support",
        "confidence",
        (F.col("confidence") / F.col("cons_support")).alias("lift"),
    )


def product_co_purchase_components(sales: DataFrame, min_receipts: int = 20) -> DataFrame:
    """Clusters of products linked by being bought together in enough receipts."""
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = receipt_baskets(sales)
    # The link list is small and read once per propagation round.
    edges = (
        pair_counts(baskets, min_receipts)
        .select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"))
        .checkpoint()
    )
    nodes = sales.where(F.col("good_name").isNotNull()).select(F.col("good_name").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("good_name"), F.col("label").alias("component"), "component_size"
    )


# -- runners ------------------------------------------------------------------


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipt_lines")


def run_basket_split_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_split_by_month(_sales(spark, data_dir))


def run_basket_split_by_month_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_split_by_month(_sales(spark, data_dir), as_written=True)


def run_basket_split_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_split_by_year_month(_sales(spark, data_dir))


def run_receipt_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipt_product_pairs(_sales(spark, data_dir))


def run_lines_only_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_only_product(_sales(spark, data_dir))


def run_lines_without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_without_products(_sales(spark, data_dir))


def run_product_pair_co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pair_co_occurrence(_sales(spark, data_dir))


def run_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_product_sets(_sales(spark, data_dir))


def run_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return association_rules(_sales(spark, data_dir))


def run_product_co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_co_purchase_components(_sales(spark, data_dir))


# -- DuckDB SQL of the expected result -------------------------------------------------------

_A = PRODUCT_A.replace("'", "''")
_B = PRODUCT_B.replace("'", "''")

_FLAGGED_LINES = f"""
  SELECT l.*, coalesce(r.has_a, false) AS has_a, coalesce(r.has_b, false) AS has_b
  FROM receipt_lines l JOIN (
    SELECT check_num, bool_or(good_name = '{_A}') AS has_a, bool_or(good_name = '{_B}') AS has_b
    FROM receipt_lines GROUP BY check_num) r USING (check_num)
"""


def _split_sql(period: str, spine: str, keys: str, both: str) -> str:
    return f"""
WITH f AS ({_FLAGGED_LINES}),
g AS (
  SELECT {period},
    sum(s_sum) FILTER (WHERE has_a AND NOT has_b AND good_name = '{_A}') AS only_a_sum,
    sum(s_sum) FILTER (WHERE has_b AND NOT has_a AND good_name = '{_B}') AS only_b_sum,
    sum(s_sum) FILTER (WHERE NOT has_a AND NOT has_b AND good_name IS NOT NULL) AS without_both
  FROM f GROUP BY ALL
), b AS ({both})
SELECT {keys},
  CAST(coalesce(b.sold_both, 0) AS DECIMAL(28,2)) AS sold_both,
  CAST(coalesce(g.only_a_sum, 0) AS DECIMAL(28,2)) AS only_a_sum,
  CAST(coalesce(g.only_b_sum, 0) AS DECIMAL(28,2)) AS only_b_sum,
  CAST(coalesce(g.without_both, 0) AS DECIMAL(28,2)) AS without_both
FROM {spine}
"""


BASKET_SPLIT_BY_MONTH_SQL = _split_sql(
    "CAST(month(sales_date) AS INTEGER) AS month",
    "(SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) s LEFT JOIN g USING (month) "
    "LEFT JOIN b USING (month)",
    "s.month",
    "SELECT CAST(month(sales_date) AS INTEGER) AS month, sum(s_sum) AS sold_both FROM f "
    f"WHERE has_a AND has_b AND good_name IN ('{_A}', '{_B}') GROUP BY ALL",
)

BASKET_SPLIT_BY_MONTH_AS_WRITTEN_SQL = _split_sql(
    "CAST(month(sales_date) AS INTEGER) AS month",
    "(SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) s LEFT JOIN g USING (month) "
    "LEFT JOIN b USING (month)",
    "s.month",
    "SELECT CAST(month(a.sales_date) AS INTEGER) AS month, sum(a.s_sum) + sum(b.s_sum) AS sold_both "
    f"FROM receipt_lines a JOIN receipt_lines b ON a.check_num = b.check_num "
    f"WHERE a.good_name = '{_A}' AND b.good_name = '{_B}' GROUP BY ALL",
)

BASKET_SPLIT_BY_YEAR_MONTH_SQL = _split_sql(
    "CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS month",
    "(SELECT CAST(y.range AS INTEGER) AS sales_year, CAST(m.range AS INTEGER) AS month "
    " FROM (SELECT min(year(sales_date)) lo, max(year(sales_date)) hi FROM receipt_lines) bounds, "
    " range(bounds.lo, bounds.hi + 1) y, range(1, 13) m) s "
    "LEFT JOIN g USING (sales_year, month) LEFT JOIN b USING (sales_year, month)",
    "s.sales_year, s.month",
    "SELECT CAST(year(sales_date) AS INTEGER) AS sales_year, CAST(month(sales_date) AS INTEGER) AS month, "
    f"sum(s_sum) AS sold_both FROM f WHERE has_a AND has_b AND good_name IN ('{_A}', '{_B}') GROUP BY ALL",
)

RECEIPT_PRODUCT_PAIRS_SQL = f"""
SELECT a.check_num, a.sales_date AS a_date, a.store_id AS a_store_id, a.s_sum AS a_sum,
       b.sales_date AS b_date, b.store_id AS b_store_id, b.s_sum AS b_sum
FROM receipt_lines a JOIN receipt_lines b ON a.check_num = b.check_num
WHERE a.good_name = '{_A}' AND b.good_name = '{_B}'
"""

LINES_ONLY_PRODUCT_SQL = f"""
SELECT * FROM receipt_lines l WHERE good_name = '{_A}'
AND NOT EXISTS (SELECT 1 FROM receipt_lines x WHERE x.check_num = l.check_num AND x.good_name = '{_B}')
"""

LINES_WITHOUT_PRODUCTS_SQL = f"""
SELECT * FROM receipt_lines l WHERE good_name IS NOT NULL AND good_name NOT IN ('{_A}', '{_B}')
AND NOT EXISTS (SELECT 1 FROM receipt_lines x WHERE x.check_num = l.check_num
                AND x.good_name IN ('{_A}', '{_B}'))
"""

_ITEMS = """
  SELECT DISTINCT check_num, sales_date, store_id, good_name FROM receipt_lines WHERE good_name IS NOT NULL
"""

PRODUCT_PAIR_CO_OCCURRENCE_SQL = f"""
WITH i AS ({_ITEMS}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT check_num, sales_date, store_id FROM receipt_lines)),
c AS (SELECT good_name, count(*) AS k FROM i GROUP BY good_name),
p AS (
  SELECT a.good_name AS product_a, b.good_name AS product_b, count(*) AS n_receipts
  FROM i a JOIN i b ON a.check_num = b.check_num AND a.sales_date = b.sales_date
   AND a.store_id IS NOT DISTINCT FROM b.store_id AND a.good_name < b.good_name
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT p.product_a, p.product_b, p.n_receipts, p.n_receipts / n.n AS support,
       p.n_receipts / ca.k AS confidence_ab, p.n_receipts / cb.k AS confidence_ba
FROM p, n, c ca, c cb WHERE ca.good_name = p.product_a AND cb.good_name = p.product_b
"""

PRODUCT_CO_PURCHASE_COMPONENTS_SQL = f"""
WITH RECURSIVE i AS ({_ITEMS}),
nodes AS (SELECT DISTINCT good_name AS node FROM receipt_lines WHERE good_name IS NOT NULL),
links AS (
  SELECT a.good_name AS src, b.good_name AS dst
  FROM i a JOIN i b ON a.check_num = b.check_num AND a.sales_date = b.sales_date
   AND a.store_id IS NOT DISTINCT FROM b.store_id AND a.good_name <> b.good_name
  GROUP BY ALL HAVING count(*) >= 20
  UNION SELECT node, node FROM nodes
),
reach(node, other) AS (
  SELECT src, dst FROM links
  UNION SELECT r.node, l.dst FROM reach r JOIN links l ON r.other = l.src
)
SELECT node AS good_name, min(other) AS component, count(DISTINCT other) AS component_size
FROM reach GROUP BY node
"""
