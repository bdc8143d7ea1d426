"""Payroll audit: overtime far above what is usual in the same agency and year."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.plans.payroll import agency_code
from lakeloom.tables import read_table

GROUP = ["fiscal_year", "agency_id"]


def _same_group(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL equals NULL (pay without an agency is a group too)."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in cols})
    condition = F.lit(True)
    for c in cols:
        condition = condition & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(renamed, condition).drop(*[f"_{c}" for c in cols])


def exact_medians(values: DataFrame, group: list[str], value: str, alias: str, step: int = 100) -> DataFrame:
    """Exact median of a decimal column per group, the mean of the middle two where their number is even.

    Values are first counted in ranges of ``step``; only the one or two ranges
    that hold the middle are sorted, so no task sorts a whole group.
    """
    ranged = values.withColumn("_range", F.floor(F.col(value) / F.lit(step)))
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_count"))
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("_count").over(whole)
    middle = counts.select(*group, "_range", (F.sum("_count").over(upto) - F.col("_count")).alias("_before"), "_count",
                           F.floor((total + 1) / 2).alias("_low"), F.floor(total / 2 + 1).alias("_high")).where(
        (F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_count") >= F.col("_low"))).drop("_count")
    candidates = _same_group(ranged, middle, [*group, "_range"])
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*group, "_range").orderBy(value))
    return (candidates.withColumn("_place", place).where(F.col("_place").between(F.col("_low"), F.col("_high")))
            .groupBy(*group).agg(((F.min(value) + F.max(value)) * F.lit(Decimal("0.5"))).alias(alias)))


def payroll_overtime_outliers(payroll: DataFrame, times: int = 3) -> DataFrame:
    """Employees paid more than ``times`` their agency's usual overtime of the year.

    Usual is the median over the employees with overtime above 0.  Repeated
    rows count once; an employee's corrections (negative rows) are included.
    """
    totals = payroll.distinct().groupBy(
        F.col("FiscalYear").alias("fiscal_year"), agency_code().alias("agency_id"),
        F.col("EmployeeID").alias("employee_id")).agg(F.sum("TotalOTPaid").alias("total_ot_paid"))
    usual = exact_medians(totals.where(F.col("total_ot_paid") > 0), GROUP, "total_ot_paid", "usual_ot_paid")
    return _same_group(totals, usual, GROUP).where(
        F.col("total_ot_paid") > F.col("usual_ot_paid") * F.lit(times)).select(
        *GROUP, "employee_id", "total_ot_paid", F.col("usual_ot_paid").cast("decimal(30,5)").alias("usual_ot_paid"))


def payroll_overtime_outliers_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_overtime_outliers(read_table(spark, root, "payroll"))


# DuckDB statement, used as a test oracle.
PAYROLL_OVERTIME_OUTLIERS_SQL = """
WITH totals AS (
  SELECT FiscalYear AS fiscal_year, coalesce(AgencyID, AgencyCode) AS agency_id, EmployeeID AS employee_id,
    sum(TotalOTPaid) AS total_ot_paid
  FROM (SELECT DISTINCT * FROM payroll) GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year, agency_id ORDER BY total_ot_paid) AS place,
    count(*) OVER (PARTITION BY fiscal_year, agency_id) AS n
  FROM totals WHERE total_ot_paid > 0
), usual AS (
  SELECT fiscal_year, agency_id,
    CAST((min(total_ot_paid) + max(total_ot_paid)) * 0.5 AS DECIMAL(30,5)) AS usual_ot_paid
  FROM ranked WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2
)
SELECT t.fiscal_year, t.agency_id, t.employee_id, CAST(t.total_ot_paid AS DECIMAL(29,4)) AS total_ot_paid, u.usual_ot_paid
FROM totals t JOIN usual u ON t.fiscal_year IS NOT DISTINCT FROM u.fiscal_year
  AND t.agency_id IS NOT DISTINCT FROM u.agency_id
WHERE t.total_ot_paid > 3 * u.usual_ot_paid
"""
