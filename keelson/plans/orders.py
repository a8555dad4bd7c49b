"""Order analytics: line prices, order totals, order facts and the reports built on them.

Inputs are ``order_headers`` (one row per delivered order header; an order id
may repeat) and ``order_details`` (one row per order line). An order's total
is the sum of its lines' net prices. Order facts are the header rows whose
order has at least one line, each joined to that total, with the order date
parsed into a calendar date, month and year.

Plan shape: lines are aggregated per ``OrderID`` with a partial (map-side)
aggregation, so only one row per order and map task is shuffled; the header
side is shuffled once on ``OrderID`` to meet the aggregate's hash
partitioning, and each report aggregates again with map-side combining, which
keeps hot customers and countries cheap. AQE turns the join into a broadcast
when the runtime size of the totals is small and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import iso_date, line_net_price
from keelson.session import read_table, scratch_folder, stored_table


def line_prices(details: DataFrame) -> DataFrame:
    """``OrderID, OrderPrice`` for every order line, repeats kept."""
    return details.select("OrderID", line_net_price("UnitPrice", "Qty", "Discount").alias("OrderPrice"))


def order_totals_of(details: DataFrame) -> DataFrame:
    """``OrderID, Total``: one row per order id in the lines; null when every price is null."""
    return line_prices(details).groupBy("OrderID").agg(F.sum("OrderPrice").alias("Total"))


def order_facts_of(headers: DataFrame, details: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Header rows with at least one line, joined to their order total, plus Date, Month and Year.

    ``extra`` names further header columns to carry (such as ``EmployeeID``).
    """
    totals = order_totals_of(details)
    kept = ["OrderID", "CustomerID", "OrderDate", "ShipCountry", *extra]
    joined = headers.select(*kept).join(totals, "OrderID", "inner")
    date = iso_date("OrderDate")
    return joined.select(
        *kept, "Total",
        date.alias("Date"),
        F.month(date).alias("Month"),
        F.year(date).alias("Year"),
    )


def orders_per_customer_of(headers: DataFrame) -> DataFrame:
    """Header rows per CustomerID (null is a group), most first, ties by CustomerID."""
    return (headers.groupBy("CustomerID").count()
            .orderBy(F.desc("count"), F.asc_nulls_first("CustomerID")))


def orders_per_country_of(headers: DataFrame) -> DataFrame:
    """Header rows per ShipCountry exactly as stored, most first, ties by ShipCountry."""
    return (headers.groupBy("ShipCountry").count()
            .orderBy(F.desc("count"), F.asc_nulls_first("ShipCountry")))


def orders_per_customer_year_of(facts: DataFrame) -> DataFrame:
    """Order facts per (CustomerID, Year)."""
    return facts.groupBy("CustomerID", "Year").count()


def revenue_per_month_of(facts: DataFrame) -> DataFrame:
    """Sum of order totals per (Month, Year); unparsed dates form one (null, null) group."""
    return facts.groupBy("Month", "Year").agg(F.sum("Total").alias("revenue"))


def avg_order_per_customer_year_of(facts: DataFrame) -> DataFrame:
    """Mean order total per (CustomerID, Year), lowest first."""
    return (facts.groupBy("CustomerID", "Year").agg(F.avg("Total").alias("avg_total"))
            .orderBy(F.asc_nulls_first("avg_total"), F.asc_nulls_first("CustomerID"), F.asc_nulls_first("Year")))


def avg_order_per_customer_of(facts: DataFrame) -> DataFrame:
    """Mean order total per CustomerID, highest first, ties by CustomerID."""
    return (facts.groupBy("CustomerID").agg(F.avg("Total").alias("avg_total"))
            .orderBy(F.desc_nulls_last("avg_total"), F.asc_nulls_first("CustomerID")))


def order_date_parts_of(headers: DataFrame) -> DataFrame:
    """Every header row with its parsed Date, Month and Year."""
    date = iso_date("OrderDate")
    return headers.select("OrderID", "OrderDate", date.alias("Date"),
                          F.month(date).alias("Month"), F.year(date).alias("Year"))


def country_revenue_per_year_of(facts: DataFrame) -> DataFrame:
    """Order count and revenue per (ShipCountry, Year)."""
    return facts.groupBy("ShipCountry", "Year").agg(F.count("*").alias("n_orders"), F.sum("Total").alias("revenue"))


def top_products_by_revenue_of(details: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue, numbered 1..k, ties by ProductID.

    The per-product aggregate combines map-side, so a product on a tenth of
    all lines costs one row per map task; the top-k is a bounded
    ``TakeOrderedAndProject``.
    """
    per_product = (details.select("ProductID", line_net_price().alias("net"))
                   .groupBy("ProductID")
                   .agg(F.sum("net").alias("revenue"), F.count("*").alias("n_lines")))
    top = per_product.orderBy(F.desc_nulls_last("revenue"), F.asc("ProductID")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("position"),
        "ProductID", "revenue", "n_lines",
    )


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.desc_nulls_last("revenue"), F.asc("ProductID"))


def unmatched_orders_audit_of(headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row auditing the order join: repeated headers, orders without lines and orphan lines.

    Both sides are reduced to one row per order id before they meet, so the
    full outer join carries distinct ids only and hot ids cannot skew it.
    """
    h = headers.groupBy("OrderID").agg(F.count("*").alias("h_rows"))
    d = details.groupBy("OrderID").agg(F.count("*").alias("d_rows"))
    both = h.join(d, "OrderID", "full_outer")
    return both.agg(
        F.coalesce(F.sum("h_rows"), F.lit(0)).cast("bigint").alias("n_header_rows"),
        F.count("h_rows").alias("n_orders"),
        (F.coalesce(F.sum("h_rows"), F.lit(0)) - F.count("h_rows")).cast("bigint").alias("n_repeated_header_rows"),
        F.count_if(F.col("h_rows").isNotNull() & F.col("d_rows").isNull()).alias("n_orders_without_lines"),
        F.coalesce(F.sum("d_rows"), F.lit(0)).cast("bigint").alias("n_line_rows"),
        F.coalesce(F.sum(F.when(F.col("h_rows").isNull(), F.col("d_rows"))), F.lit(0)).cast("bigint")
        .alias("n_orphan_lines"),
    )


def approx_customers_per_country_of(headers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per ShipCountry with a mergeable HLL sketch.

    Each map task builds a fixed-size sketch per country and only sketches are
    shuffled, so a country holding a third of all orders costs no more than a
    small one. Below a few thousand distinct values the sketch keeps exact
    coupons, so small counts come out exact; above, the relative standard
    error is about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at 14).
    """
    return headers.groupBy("ShipCountry").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_config_k)).alias("n_customers"))


def approx_median_order_total_per_year_of(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median order total per Year with mergeable quantile summaries.

    The rank error is at most ``1 / accuracy`` of the group's count. Orders without a
    total don't count; a year of nothing else has no orders and a null median.
    """
    return facts.groupBy("Year").agg(
        F.count("Total").alias("n_orders"),
        F.percentile_approx("Total", 0.5, accuracy).alias("median_total"),
    )


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_headers")


def _details(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_details")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return order_facts_of(_headers(spark, folder), _details(spark, folder))


def line_net_price_report(spark: SparkSession, folder: str) -> DataFrame:
    """Net price of every order line."""
    return line_prices(_details(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total net value of each order id found in the lines."""
    return order_totals_of(_details(spark, folder))


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts written once as a Parquet table and read back for the reports."""
    return write_order_facts(spark, _facts(spark, folder), scratch_folder(spark, "order-facts"))


def write_order_facts(spark: SparkSession, facts: DataFrame, path: str) -> DataFrame:
    """Write order facts to ``path`` (replacing it) and return the written table."""
    facts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer, with or without lines, most first."""
    return orders_per_customer_of(_headers(spark, folder))


def orders_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per shipping country, most first."""
    return orders_per_country_of(_headers(spark, folder))


def orders_per_customer_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with lines per customer and calendar year."""
    return orders_per_customer_year_of(_facts(spark, folder))


def revenue_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar month and year."""
    return revenue_per_month_of(_facts(spark, folder))


def avg_order_per_customer_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order total per customer and year, lowest first."""
    return avg_order_per_customer_year_of(_facts(spark, folder))


def avg_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order total per customer, highest first (the flagship report)."""
    return avg_order_per_customer_of(_facts(spark, folder))


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed date, month and year of every order header."""
    return order_date_parts_of(_headers(spark, folder))


def country_revenue_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and revenue per ship country and year."""
    return country_revenue_per_year_of(_facts(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by net revenue."""
    return top_products_by_revenue_of(_details(spark, folder))


def unmatched_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of headers without lines, lines without headers and repeated headers."""
    return unmatched_orders_audit_of(_headers(spark, folder), _details(spark, folder))


def approx_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per ship country."""
    return approx_customers_per_country_of(_headers(spark, folder))


def approx_median_order_total_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median order total per year."""
    return approx_median_order_total_per_year_of(_facts(spark, folder))


def customer_order_value_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The order program end to end, with its side reports written under ``output``.

    Headers are bound to the order record with every column as text and
    lines to the typed order-line record; the text order id is converted to
    the lines' 64-bit id for the join. Order facts are computed once and
    written (``order_facts``); every report reads that table: ``per_customer``,
    ``per_country``, ``per_customer_year``, ``revenue_per_month`` and
    ``avg_per_customer_year``. Returns the mean order value per customer,
    highest first.
    """
    from keelson.sources.files import bind_record, write_parquet
    from keelson.sources.records import ORDER_LINE, ORDER_TEXT

    output = output or scratch_folder(spark, "customer-order-value")
    headers = bind_record(_headers(spark, folder), ORDER_TEXT)
    lines = bind_record(_details(spark, folder), ORDER_LINE)
    write_parquet(orders_per_customer_of(headers), f"{output}/per_customer")
    write_parquet(orders_per_country_of(headers), f"{output}/per_country")
    keyed = headers.withColumn("OrderID", F.col("OrderID").try_cast("bigint"))
    facts = write_order_facts(spark, order_facts_of(keyed, lines), f"{output}/order_facts")
    write_parquet(orders_per_customer_year_of(facts), f"{output}/per_customer_year")
    write_parquet(revenue_per_month_of(facts), f"{output}/revenue_per_month")
    write_parquet(avg_order_per_customer_year_of(facts), f"{output}/avg_per_customer_year")
    return avg_order_per_customer_of(facts)


def monthly_order_growth_of(facts: DataFrame) -> DataFrame:
    """Orders and revenue per (ShipCountry, Year, Month) and their change from the month before.

    ``facts`` is aggregated to one row per country and month first; the change compares rows of
    one country in order of time and is null unless the row before is of the calendar month before.
    """
    from pyspark.sql import Window

    months = facts.where(F.col("Year").isNotNull()).groupBy("ShipCountry", "Year", "Month").agg(
        F.count("*").alias("n_orders"), F.sum("Total").alias("revenue"))
    number = F.col("Year") * 12 + F.col("Month")
    before = Window.partitionBy("ShipCountry").orderBy(number)
    follows = F.lag(number).over(before) == number - 1
    return months.select("ShipCountry", "Year", "Month", "n_orders", "revenue", *[
        F.when(follows, F.col(c) - F.lag(c).over(before)).alias(name)
        for c, name in (("n_orders", "orders_change"), ("revenue", "revenue_change"))])


def monthly_order_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of revenue and order count per ship country."""
    return monthly_order_growth_of(_facts(spark, folder))


def products_bought_together_of(details: DataFrame) -> DataFrame:
    """Pairs of products that share an order: orders with both, confidence either way, and lift.

    An order counts each product once. The baskets are written once and joined with themselves by order,
    so pairs arise within an order only, and are counted map-side.
    """
    baskets = stored_table(details.select("OrderID", "ProductID").distinct(), "baskets")
    n_baskets = baskets.agg(F.count_distinct("OrderID")).scalar()
    sizes = baskets.groupBy("ProductID").agg(F.count("*").alias("n"))
    a = baskets.select("OrderID", F.col("ProductID").alias("product_a"))
    b = baskets.select("OrderID", F.col("ProductID").alias("product_b"))
    pairs = (a.join(b, "OrderID").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")))
    both = F.col("n_orders").cast("double")
    return (pairs.join(sizes.select(F.col("ProductID").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(sizes.select(F.col("ProductID").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "n_orders", (both / F.col("n_a")).alias("confidence_ab"),
                    (both / F.col("n_b")).alias("confidence_ba"),
                    (both * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of products stands on one order, and how much more often than by chance."""
    return products_bought_together_of(_details(spark, folder))


def customer_cohort_retention_of(headers: DataFrame) -> DataFrame:
    """Customers per month of first order who order again, by calendar months since.

    One aggregation reduces every customer to the set of months with an order, which the calendar bounds.
    """
    from pyspark.sql import Window

    month = F.trunc(iso_date("OrderDate"), "month")
    customers = (headers.where(F.col("CustomerID").isNotNull()).select("CustomerID", month.alias("month"))
                 .where("month IS NOT NULL").groupBy("CustomerID").agg(F.collect_set("month").alias("months")))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    number = [F.year(c) * 12 + F.month(c) for c in ("month", "cohort")]
    counts = (active.groupBy("cohort", (number[0] - number[1]).cast("int").alias("months_since"))
              .agg(F.count("*").alias("n_customers")))
    # All customers of a cohort order in its first month.
    size = F.max("n_customers").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", "n_customers", (F.col("n_customers") / size).alias("share"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return customer_cohort_retention_of(_headers(spark, folder))
