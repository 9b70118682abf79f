"""What the same customers buy, in the web shop or in stores, and what to recommend to them.

Both reports start from one row per customer and product, however often it was bought. The pairs
of products of one customer grow with the square of their number, so customers with many products
are cut into blocks of products, and every pair of blocks is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.sources import tables

#: About how many products of a customer share a join key.
BLOCK_PRODUCTS = 500

_BOUGHT_SQL = """
bought AS (
  SELECT DISTINCT user_id, lower(trim(product)) AS product
  FROM (SELECT user_id, product, amount FROM web_orders UNION ALL SELECT user_id, product, amount FROM store_orders)
  WHERE amount > 0 AND trim(product) <> ''
)"""

PRODUCT_AFFINITY_SQL = f"""
WITH {_BOUGHT_SQL},
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product < b.product
  GROUP BY ALL
)
SELECT product_a, product_b, customers, a.n AS customers_a, b.n AS customers_b,
       customers * (SELECT count(DISTINCT user_id) FROM bought) / (a.n * b.n)::DOUBLE AS lift
FROM pairs JOIN buyers a ON a.product = product_a JOIN buyers b ON b.product = product_b
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {_BOUGHT_SQL},
shared AS (
  SELECT a.user_id, b.user_id AS other, count(*) AS n
  FROM bought a JOIN bought b ON a.product = b.product AND a.user_id <> b.user_id
  GROUP BY ALL
),
scores AS (
  SELECT s.user_id, o.product, sum(s.n)::BIGINT AS score
  FROM shared s JOIN bought o ON o.user_id = s.other
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = s.user_id AND b.product = o.product)
  GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS rank, product, score
FROM scores QUALIFY rank <= 10
"""


def purchases(web: DataFrame, store: DataFrame) -> DataFrame:
    """``user_id`` and ``product``, once per customer and product bought in either shop.

    Orders without a positive amount or a product name don't count. Names are compared in lower
    case, without spaces around them.
    """
    orders = web.select("user_id", "product", "amount").unionByName(store.select("user_id", "product", "amount"))
    counted = orders.where((F.col("amount") > 0) & (F.trim("product") != ""))
    return counted.select("user_id", F.lower(F.trim("product")).alias("product")).distinct()


def bought_together(bought: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_a`` < ``product_b`` and how many ``customers`` bought both."""
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count("*") / block_products).cast("int").alias("blocks"))
    placed = bought.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = placed.select("user_id", F.col("product").alias("product_a"), F.col("block").alias("block_a"), every.alias("block_b"))
    b = placed.select("user_id", F.col("product").alias("product_b"), F.col("block").alias("block_b"), every.alias("block_a"))
    pairs = a.join(b, ["user_id", "block_a", "block_b"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("customers"))


def affinity(bought: DataFrame) -> DataFrame:
    """Pairs of products with a customer in common, and how much likelier than by chance (``lift``)."""
    buyers = bought.groupBy("product").agg(F.count("*").alias("n"))
    pairs = bought_together(bought)
    pairs = pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("customers_a")), "product_a")
    pairs = pairs.join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("customers_b")), "product_b")
    everyone = bought.agg(F.count_distinct("user_id")).scalar()
    lift = F.col("customers") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift"))


def recommendations(bought: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` products for each customer that they haven't bought.

    A product's score is the number of purchases that its buyers share with the customer. This is
    the sum, over all that the customer bought, of how many bought it together with the product,
    so customers are never compared with each other.
    """
    pairs = bought_together(bought)
    together = pairs.select(F.col("product_a").alias("has"), F.col("product_b").alias("product"), "customers").unionByName(
        pairs.select(F.col("product_b").alias("has"), F.col("product_a").alias("product"), "customers")
    )
    scores = bought.withColumnRenamed("product", "has").join(together, "has").groupBy("user_id", "product").agg(F.sum("customers").alias("score"))
    new = scores.join(bought, ["user_id", "product"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("user_id", "rank", "product", "score")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity(purchases(tables.web_orders(spark, data_dir), tables.store_orders(spark, data_dir)))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations(purchases(tables.web_orders(spark, data_dir), tables.store_orders(spark, data_dir)))
