"""Jobs on order lines: totals from daily summaries, and a store for questions about dates and prices."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.daily_totals import cube, store_days
from tessera.plans.registry import job
from tessera.session import read_table, work_path
from tessera.sources.range_store import write_range_store

PRICE_BAND = 20_000


@job
def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, revenue and customers by ship month, return flag and order priority, with all subtotals."""
    orders = read_table(spark, tables_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_orderpriority", "o_custkey")
    lines = read_table(spark, tables_dir, "lineitem").join(orders, "l_orderkey", "left")
    store = work_path(spark, "sales-days", unique=True)
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    store_days(lines, store, F.to_date("l_shipdate"), ["l_returnflag", "o_orderpriority"], revenue, "o_custkey")
    month = F.trunc(F.col("day").cast("date"), "month")
    by = {"ship_month": month, "l_returnflag": F.col("l_returnflag"), "o_orderpriority": F.col("o_orderpriority")}
    return cube(spark, store, by).withColumnsRenamed({"n_rows": "n_lines", "amount": "revenue", "n_different": "n_customers"})


@job
def lineitem_range_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store order lines by ship date and price, and ask for every year and price band how many files an answer takes."""
    lines = read_table(spark, tables_dir, "lineitem")
    store = write_range_store(lines, work_path(spark, "lineitem-ranges", unique=True), "l_shipdate", "l_extendedprice")
    band = F.floor(F.col("l_extendedprice") / PRICE_BAND).cast("int")
    usable = F.col("l_shipdate").isNotNull() & F.col("l_extendedprice").isNotNull() & ~F.isnan("l_extendedprice")
    asked = lines.where(usable).select(F.year("l_shipdate").alias("year"), band.alias("band")).distinct().collect()
    quantity = F.when(F.isnan("l_quantity"), 0.0).otherwise(F.coalesce("l_quantity", F.lit(0.0)))
    answers = []
    for year, price in sorted(asked):
        dates, prices = (datetime(year, 1, 1), datetime(year + 1, 1, 1)), (float(price * PRICE_BAND), float((price + 1) * PRICE_BAND))
        read = len(store.files_for(dates, prices))
        answers.append(store.find(dates, prices).agg(
            F.lit(year).alias("ship_year"), F.lit(price).alias("price_band"), F.count(F.lit(1)).alias("n_lines"), F.sum(quantity).alias("quantity"),
            F.lit(len(store.files)).cast("long").alias("files"), F.lit(read).cast("long").alias("files_read"),
        ))
    if not answers:
        return spark.createDataFrame([], "ship_year int, price_band int, n_lines long, quantity double, files long, files_read long")
    return reduce(DataFrame.union, answers)


# SQL stating exact results (checks, not used by the jobs).
RANGE_ANSWERS_SQL = f"""SELECT CAST(year(l_shipdate) AS INTEGER) AS ship_year, CAST(floor(l_extendedprice / {PRICE_BAND}) AS INTEGER) AS price_band,
  count(*) AS n_lines, sum(CASE WHEN isnan(l_quantity) THEN 0 ELSE coalesce(l_quantity, 0) END) AS quantity
FROM lineitem WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice) GROUP BY ALL"""
CUBE_SQL = """WITH l AS (
  SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month, l_returnflag, o_orderpriority, o_custkey,
    l_extendedprice * (1 - l_discount) AS r
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
SELECT concat_ws(',', CASE WHEN grouping(ship_month) = 0 THEN 'ship_month' END, CASE WHEN grouping(l_returnflag) = 0 THEN 'l_returnflag' END,
    CASE WHEN grouping(o_orderpriority) = 0 THEN 'o_orderpriority' END) AS split_by,
  ship_month, l_returnflag, o_orderpriority, count(*) AS n_lines,
  sum(CASE WHEN r IS NULL OR isnan(r) THEN 0 ELSE r END) AS revenue, count(DISTINCT o_custkey) AS n_customers
FROM l GROUP BY CUBE (ship_month, l_returnflag, o_orderpriority)"""
