"""Relational jobs over order streams, word tallies and the TPC-H tables.

These are plain Catalyst plans: filters and projections reach the Parquet scans, aggregates
run partially on the map side before their shuffle, and joins are chosen by the planner
(broadcast below the measured size threshold, sort-merge with skew splitting above it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running
from eventide.operators.watermark import window_closed, window_end_ms, with_watermark_before
from eventide.sources import tables

# TPC-H Q3 parameters of the shipping-priority job.
Q3_SEGMENT = "AUTOMOBILE"
Q3_DATE = "1995-03-12"


# --- word count -------------------------------------------------------------------------------


def word_totals(words: DataFrame) -> DataFrame:
    """Total frequency per exact word (NULL words form one group), ordered by word."""
    return words.groupBy("word").agg(F.sum("frequency").alias("frequency")).orderBy("word")


def word_totals_sql(words: DataFrame) -> DataFrame:
    """The same word count written in SQL over a temporary view."""
    words.createOrReplaceTempView("word_freqs_view")
    return words.sparkSession.sql(
        "SELECT word, SUM(frequency) AS frequency FROM word_freqs_view GROUP BY word ORDER BY word"
    )


def words_with_total(words: DataFrame, total: int = 2) -> DataFrame:
    """Words whose total frequency equals ``total`` (a HAVING filter on the aggregate)."""
    return (
        words.groupBy("word")
        .agg(F.sum("frequency").alias("frequency"))
        .where(F.col("frequency") == F.lit(total))
    )


# --- order streams ----------------------------------------------------------------------------

ORDER_OUT = ["user_id", "product", "amount"]


def union_filtered(web: DataFrame, store: DataFrame) -> DataFrame:
    """UNION ALL of web orders above 2 units and store orders below 2 units, as SQL."""
    spark = web.sparkSession
    web.createOrReplaceTempView("web_orders_view")
    store.createOrReplaceTempView("store_orders_view")
    return spark.sql(
        "SELECT user_id, product, amount FROM web_orders_view WHERE amount > 2 "
        "UNION ALL "
        "SELECT user_id, product, amount FROM store_orders_view WHERE amount < 2"
    )


def union_then_filter(web: DataFrame, store: DataFrame) -> DataFrame:
    """Union of both streams keeping duplicates, then orders above 2 units."""
    both = web.select(*ORDER_OUT).unionByName(store.select(*ORDER_OUT))
    return both.where(F.col("amount") > F.lit(2))


def rolling_amount(orders: DataFrame, **kw) -> DataFrame:
    """Per user, the running total of amount; product keeps the user's first order's value."""
    out = running(
        orders,
        ["user_id"],
        "order_id",
        [
            Running("_sum", "sum", F.col("amount").cast("long")),
            Running("_first_product", "first", F.col("product")),
        ],
        dedup_on_order=True,
        **kw,
    )
    return out.select(
        "order_id",
        "user_id",
        F.coalesce(F.col("_sum"), F.lit(0).cast("long")).alias("amount_sum"),
        F.col("_first_product").alias("product"),
    )


def _accepted_order_windows(orders: DataFrame, size_ms: int, delay_ms: int, **kw) -> DataFrame:
    """Orders with a time, each with its window end, minus those whose window had closed.

    Copies of an order all count; a copy never moves the watermark past its own window.
    """
    rows = orders.where(F.col("ts").isNotNull()).withColumn("ts_ms", F.unix_millis("ts"))
    rows = with_watermark_before(rows, ts_ms="ts_ms", order="order_id", delay_ms=delay_ms, dedup_on_order=False, **kw)
    rows = rows.withColumn("end_ms", window_end_ms("ts_ms", size_ms))
    return rows.where(~window_closed(F.col("end_ms"), F.col("wm_ms")))


def window_order_stats(orders: DataFrame, size_ms: int = 5_000, delay_ms: int = 3_000, **kw) -> DataFrame:
    """Per event-time window: orders, total quantity and exact distinct products."""
    rows = _accepted_order_windows(orders, size_ms, delay_ms, **kw)
    out = rows.groupBy("end_ms").agg(
        F.count(F.lit(1)).alias("order_num"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("product").alias("unique_products"),
    )
    start = F.timestamp_millis(F.col("end_ms") - F.lit(size_ms))
    return out.select(
        F.date_format(start, "yyyy-MM-dd HH:mm:ss.SSS").alias("window_start"),
        "order_num",
        "total_amount",
        "unique_products",
    )


def hourly_order_stats_approx(
    orders: DataFrame, size_ms: int = 3_600_000, delay_ms: int = 3_000, rsd: float = 0.01, **kw
) -> DataFrame:
    """Per hour: exact order count and quantity, HyperLogLog++ distinct products and users."""
    rows = _accepted_order_windows(orders, size_ms, delay_ms, **kw)
    out = rows.groupBy("end_ms").agg(
        F.count(F.lit(1)).alias("order_num"),
        F.sum("amount").alias("total_amount"),
        F.approx_count_distinct("product", rsd).cast("double").alias("products_approx"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_approx"),
    )
    return out.select(
        F.timestamp_millis(F.col("end_ms") - F.lit(size_ms)).alias("window_start"),
        "order_num",
        "total_amount",
        "products_approx",
        "users_approx",
    )


# --- TPC-H ------------------------------------------------------------------------------------


def shipping_priority(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    segment: str = Q3_SEGMENT,
    date: str = Q3_DATE,
) -> DataFrame:
    """Revenue per order of a market segment, ordered before and shipped after ``date``.

    Sorted by revenue, then order date, both descending; no limit.
    """
    d = F.to_date(F.lit(date))
    c = customer.where(F.col("c_mktsegment") == F.lit(segment)).select("c_custkey")
    o = orders.withColumn("orderdate", F.to_date("o_orderdate")).where(F.col("orderdate") < d).select(
        "o_orderkey", "o_custkey", "orderdate", "o_orderpriority"
    )
    li = lineitem.where(F.to_date("l_shipdate") > d).select(
        "l_orderkey", (F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))).alias("rev")
    )
    joined = li.join(o, li["l_orderkey"] == o["o_orderkey"]).join(c, o["o_custkey"] == c["c_custkey"])
    per_order = joined.groupBy("o_orderkey", "orderdate", "o_orderpriority").agg(F.sum("rev").alias("revenue"))
    return per_order.select(
        F.col("o_orderkey").alias("orderkey"),
        "revenue",
        "orderdate",
        F.col("o_orderpriority").alias("priority"),
    ).orderBy(F.col("revenue").desc(), F.col("orderdate").desc())


# --- delimited text exports ------------------------------------------------------------------


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write rows as ``sep``-delimited text: dates as yyyy-MM-dd, NULL as an empty field, text
    quoted when it holds the separator or a quote, numbers in a form that reads back exactly."""
    cols = [
        F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz", "date")
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols).write.option("sep", sep).option("quote", '"').option("escape", '"')
        .option("nullValue", "").option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).mode("error").csv(path)
    )


def scan_delimited(
    spark: SparkSession, path: str, fields: dict[int, tuple[str, str]], width: int, sep: str = "|"
) -> DataFrame:
    """Read chosen fields of a delimited file by position: ``{position: (name, type)}``.

    The other positions are declared as text and never selected, so the CSV reader's column
    pruning skips converting them.
    """
    schema = ", ".join(
        f"_c{i} {fields[i][1] if i in fields else 'string'}" for i in range(width)
    )
    df = spark.read.schema(schema).option("sep", sep).option("quote", '"').option("escape", '"').csv(path)
    return df.select(*[F.col(f"_c{i}").alias(name) for i, (name, _) in sorted(fields.items())])


# Fields of the Q3 result file, by position.
Q3_RESULT_FIELDS = {0: ("orderkey", "bigint"), 1: ("revenue", "double"), 2: ("orderdate", "date"), 3: ("priority", "string")}
# Positions of the line-item fields the Q3 job loads from its text export.
Q3_LINEITEM_FIELDS = {0: ("id", "bigint"), 5: ("extd_price", "double"), 6: ("discount", "double"), 10: ("ship_date", "string")}


# --- jobs over the input tables -----------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_totals_sql(tables.word_freqs(spark, data_dir))


def word_count_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return words_with_total(tables.word_freqs(spark, data_dir))


def order_union_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_filtered(tables.web_orders(spark, data_dir), tables.store_orders(spark, data_dir))


def order_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_then_filter(tables.web_orders(spark, data_dir), tables.store_orders(spark, data_dir))


def rolling_sum_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_amount(tables.web_orders(spark, data_dir))


def order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_order_stats(tables.web_orders(spark, data_dir))


def order_hourly_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_order_stats_approx(tables.web_orders(spark, data_dir))


def shipping_priority_q3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 over the TPC-H tables; the sorted result is also written as '|'-delimited text
    below the shared folder, read back, and sorted again, as files come back in any order."""
    from eventide.session import run_dir

    result = shipping_priority(
        tables.table(spark, data_dir, "customer"),
        tables.table(spark, data_dir, "orders"),
        tables.table(spark, data_dir, "lineitem"),
    )
    path = f"{run_dir(spark, 'shipping_priority_q3')}/result"
    write_delimited(result, path)
    return scan_delimited(spark, path, Q3_RESULT_FIELDS, 4).orderBy(F.col("revenue").desc(), F.col("orderdate").desc())


def q3_fields_from_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lineitem as '|'-delimited text below the shared folder, then load Q3's fields."""
    from eventide.session import run_dir

    lineitem = tables.table(spark, data_dir, "lineitem")
    path = f"{run_dir(spark, 'lineitem_export')}/lineitem"
    write_delimited(lineitem, path)
    return scan_delimited(spark, path, Q3_LINEITEM_FIELDS, len(lineitem.columns))


# --- DuckDB reference SQL over the input tables, used by the tests ---------------------------

WORD_COUNT_SQL = "SELECT word, sum(frequency) AS frequency FROM word_freqs GROUP BY word ORDER BY word"
WORD_COUNT_HAVING_SQL = (
    "SELECT word, sum(frequency) AS frequency FROM word_freqs GROUP BY word HAVING sum(frequency) = 2"
)
ORDER_UNION_FILTERED_SQL = """
SELECT user_id, product, amount FROM web_orders WHERE amount > 2
UNION ALL
SELECT user_id, product, amount FROM store_orders WHERE amount < 2
"""
ORDER_UNION_ALL_SQL = """
SELECT * FROM (
  SELECT user_id, product, amount FROM web_orders UNION ALL SELECT user_id, product, amount FROM store_orders
) WHERE amount > 2
"""
ROLLING_SUM_AMOUNT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM web_orders)
SELECT order_id, user_id,
       coalesce(sum(amount) OVER (PARTITION BY user_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS amount_sum,
       first_value(product) OVER (PARTITION BY user_id ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS product
FROM o
"""
# Orders with a time, each with its watermark (3 s bound) and 5 s window end.
_ORDER_WINDOWS = """
WITH o AS (SELECT *, epoch_ms(ts) AS ts_ms FROM web_orders WHERE ts IS NOT NULL),
w AS (
  SELECT *, max(ts_ms) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm_ms,
         ts_ms - (ts_ms % {size}) + {size} AS end_ms
  FROM o
)
"""
ORDER_WINDOW_STATS_SQL = _ORDER_WINDOWS.format(size=5_000) + """
SELECT strftime(epoch_ms(end_ms - 5000), '%Y-%m-%d %H:%M:%S.%g') AS window_start, count(*) AS order_num,
       sum(amount) AS total_amount, count(DISTINCT product) AS unique_products
FROM w WHERE wm_ms IS NULL OR end_ms - 1 > wm_ms GROUP BY end_ms
"""
SHIPPING_PRIORITY_Q3_SQL = """
SELECT o.o_orderkey AS orderkey, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
       CAST(o.o_orderdate AS DATE) AS orderdate, o.o_orderpriority AS priority
FROM customer c JOIN orders o ON o.o_custkey = c.c_custkey JOIN lineitem l ON l.l_orderkey = o.o_orderkey
WHERE c.c_mktsegment = 'AUTOMOBILE' AND CAST(o.o_orderdate AS DATE) < DATE '1995-03-12'
  AND CAST(l.l_shipdate AS DATE) > DATE '1995-03-12'
GROUP BY o.o_orderkey, CAST(o.o_orderdate AS DATE), o.o_orderpriority
ORDER BY revenue DESC, orderdate DESC
"""
Q3_FIELDS_FROM_DELIMITED_SQL = """
SELECT l_orderkey AS id, l_extendedprice AS extd_price, l_discount AS discount,
       strftime(l_shipdate, '%Y-%m-%d') AS ship_date
FROM lineitem
"""
