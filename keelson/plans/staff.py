"""Staff reports and the SQL program over staff, orders and order lines.

The staff table is a small dimension next to the orders. Every report that
counts orders per employee aggregates the orders first (map-side combine) and
joins the per-employee result to staff, so the handful of employees who take
a large share of all orders never meet the join as hot keys; the row-level
order pairs route those employees' orders through a bounded broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import full_name
from keelson.operators.hierarchy import roll_up
from keelson.operators.relational import split_hot_join
from keelson.plans.orders import order_facts_of, order_totals_of
from keelson.session import read_table, reliable_checkpoint, scratch_folder
from keelson.sources.files import bind_record, write_parquet
from keelson.sources.records import EMPLOYEE, ORDER, ORDER_LINE

STAFF_COLUMNS = [f.name for f in EMPLOYEE.fields]

# Orders taken per employee with the employee's full name, most first. The
# orders are counted before the join so hot employees are a single row each.
ORDERS_PER_EMPLOYEE_SQL = """
SELECT o.num_orders, e.EmployeeID AS employee, CONCAT(e.FirstName, ' ', e.LastName) AS name
FROM {staff} e,
     (SELECT EmployeeID, count(*) AS num_orders FROM {orders} WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID) o
WHERE e.EmployeeID = o.EmployeeID
ORDER BY num_orders DESC, employee ASC
"""

WASHINGTON_SQL = "SELECT * FROM {staff} WHERE State = 'WA'"


def staff_full_name_of(staff: DataFrame) -> DataFrame:
    return staff.select("EmployeeID", full_name("FirstName", "LastName").alias("name"))


def staff_in_state_of(staff: DataFrame, state: str = "WA") -> DataFrame:
    """Staff whose State equals ``state`` exactly (case and spaces matter)."""
    return staff.where(F.col("State") == F.lit(state)).select(*STAFF_COLUMNS)


def staff_order_pairs_of(staff: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per (staff row, order header row) with equal EmployeeID."""
    s = staff.select("EmployeeID", "FirstName", "LastName")
    o = headers.select("EmployeeID", "OrderID", "OrderDate")
    pairs = split_hot_join(o, s, "EmployeeID", "EmployeeID")
    return pairs.select("EmployeeID", "FirstName", "LastName", "OrderID", "OrderDate")


def staff_revenue_per_year_of(staff: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders taken and revenue per (EmployeeID, Year) with the employee's full name."""
    facts = order_facts_of(headers, details, extra=("EmployeeID",))
    per_year = (facts.where(F.col("EmployeeID").isNotNull())
                .groupBy("EmployeeID", "Year")
                .agg(F.count("*").alias("n_orders"), F.sum("Total").alias("revenue")))
    names = staff_full_name_of(staff)
    return per_year.join(names, "EmployeeID", "inner").select("EmployeeID", "Year", "name", "n_orders", "revenue")


def orders_per_employee_sql(spark: SparkSession, staff_view: str, orders_view: str) -> DataFrame:
    """The per-employee order count written in SQL over two registered views."""
    return spark.sql(ORDERS_PER_EMPLOYEE_SQL.format(staff=staff_view, orders=orders_view))


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def staff_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Full name of every employee."""
    return staff_full_name_of(read_table(spark, folder, "staff"))


def staff_in_washington(spark: SparkSession, folder: str) -> DataFrame:
    """Staff whose State is exactly WA."""
    return staff_in_state_of(read_table(spark, folder, "staff"))


def staff_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each order paired with the employee who took it."""
    return staff_order_pairs_of(read_table(spark, folder, "staff"), read_table(spark, folder, "order_headers"))


def staff_revenue_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per employee and year."""
    return staff_revenue_per_year_of(read_table(spark, folder, "staff"), read_table(spark, folder, "order_headers"),
                                     read_table(spark, folder, "order_details"))


def staff_parquet_read(spark: SparkSession, folder: str) -> DataFrame:
    """The staff Parquet table with its stored schema."""
    return read_table(spark, folder, "staff")


def staff_order_sql_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The SQL program: bind the three tables to their records, register views and report.

    Side outputs written under ``output``: ``washington_staff`` (State exactly
    WA) and ``row_counts`` (one row with the size of each input). Returns the
    orders per employee with full name, most first.
    """
    output = output or scratch_folder(spark, "staff-order-sql")
    staff = bind_record(read_table(spark, folder, "staff"), EMPLOYEE)
    orders = bind_record(read_table(spark, folder, "order_headers"), ORDER)
    lines = bind_record(read_table(spark, folder, "order_details"), ORDER_LINE)
    suffix = scratch_suffix(output)
    views = {name: f"{name}_{suffix}" for name in ("staff", "orders", "order_lines")}
    staff.createOrReplaceTempView(views["staff"])
    orders.createOrReplaceTempView(views["orders"])
    lines.createOrReplaceTempView(views["order_lines"])
    write_parquet(spark.sql(WASHINGTON_SQL.format(staff=views["staff"])), f"{output}/washington_staff")
    counts = spark.sql(
        f"SELECT (SELECT count(*) FROM {views['staff']}) AS n_staff, "
        f"(SELECT count(*) FROM {views['orders']}) AS n_orders, "
        f"(SELECT count(*) FROM {views['order_lines']}) AS n_order_lines")
    write_parquet(counts, f"{output}/row_counts")
    return orders_per_employee_sql(spark, views["staff"], views["orders"])


def scratch_suffix(path: str) -> str:
    """A view-name-safe suffix derived from an output path."""
    import hashlib
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]


def staff_parquet_conversion_job(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Convert headed staff CSV to Parquet, replacing earlier output, and read the Parquet back.

    The columns have the types of the employee record, so a zip code keeps its leading zero.
    """
    from keelson.sources.files import read_csv_inferred

    write_parquet(read_csv_inferred(spark, csv_path, schema=EMPLOYEE), output)
    return spark.read.parquet(output)


def staff_team_revenue_of(staff: DataFrame, headers: DataFrame, details: DataFrame) -> DataFrame:
    """Headcount and revenue of every employee's team: the employee and all direct and indirect reports.

    Orders are summed per employee before they meet the staff table, so an employee with a large share
    of all orders is one row there. People who report to each other in a circle are all in one team.
    """
    own = (headers.where(F.col("EmployeeID").isNotNull()).select("EmployeeID", "OrderID")
           .join(order_totals_of(details), "OrderID")
           .groupBy("EmployeeID").agg(F.sum("Total").alias("own_revenue")))
    people = staff.select("EmployeeID", "ReportsTo").join(own, "EmployeeID", "left").select(
        "EmployeeID", "ReportsTo", F.coalesce("own_revenue", F.lit(0.0)).alias("own_revenue"))
    people = reliable_checkpoint(people)
    teams = roll_up(people.select("EmployeeID", "ReportsTo", F.lit(1).cast("bigint").alias("team_size"),
                                  F.col("own_revenue").alias("team_revenue")),
                    "EmployeeID", "ReportsTo", ["team_size", "team_revenue"])
    return people.join(teams, "EmployeeID").select("EmployeeID", "team_size", "own_revenue", "team_revenue")


def staff_team_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Team size, own revenue and team revenue of every employee."""
    return staff_team_revenue_of(read_table(spark, folder, "staff"), read_table(spark, folder, "order_headers"),
                                 read_table(spark, folder, "order_details"))
