"""Payroll integration and validation.

Two yearly pay files are stacked into one typed table although the 2022
file names the agency column ``AgencyID`` and the 2023 file ``AgencyCode``.
Checks report stray fiscal years, employees missing from the master and
agency names that disagree with the agency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.tables import read_table

# Pay-file column -> integrated column.
PAYROLL_RENAMES = [
    ("FiscalYear", "fiscal_year"), ("PayrollNumber", "payroll_number"), ("AgencyName", "agency_name"),
    ("EmployeeID", "employee_id"), ("LastName", "last_name"), ("FirstName", "first_name"),
    ("WorkLocationBorough", "work_location_borough"), ("TitleCode", "title_code"),
    ("TitleDescription", "title_description"), ("LeaveStatusasofJune30", "leave_status"),
    ("BaseSalary", "base_salary"), ("PayBasis", "pay_basis"), ("RegularHours", "regular_hours"),
    ("RegularGrossPaid", "regular_gross_paid"), ("OTHours", "ot_hours"), ("TotalOTPaid", "total_ot_paid"),
    ("TotalOtherPay", "total_other_pay"), ("source_file", "source_file"),
]

INTEGRATED_COLUMNS = ["fiscal_year", "payroll_number", "agency_id", "agency_name", "employee_id", "last_name",
                      "first_name", "agency_start_date", "work_location_borough", "title_code",
                      "title_description", "leave_status", "base_salary", "pay_basis", "regular_hours",
                      "regular_gross_paid", "ot_hours", "total_ot_paid", "total_other_pay", "source_file"]


# Declared types of the pay-file columns; each yearly file names the agency
# column its own way (AgencyID or AgencyCode).
PAY_FILE_TYPES = {
    "FiscalYear": "int", "PayrollNumber": "int", "AgencyID": "bigint", "AgencyCode": "bigint",
    "AgencyName": "string", "EmployeeID": "bigint", "LastName": "string", "FirstName": "string",
    "AgencyStartDate": "string", "WorkLocationBorough": "string", "TitleCode": "string",
    "TitleDescription": "string", "LeaveStatusasofJune30": "string", "BaseSalary": "decimal(19,4)",
    "PayBasis": "string", "RegularHours": "decimal(10,2)", "RegularGrossPaid": "decimal(19,4)",
    "OTHours": "decimal(10,2)", "TotalOTPaid": "decimal(19,4)", "TotalOtherPay": "decimal(19,4)",
}


def read_pay_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Stack yearly pay CSV files, each read with its own header names.

    Files are matched by column name, so the renamed agency column of one
    year is NULL in the other; values are read as text and cast to the
    declared types (ANSI, so a bad number fails).  ``source_file`` is the file
    name.
    """
    from lakeloom.sources.readers import read_csv_text

    stacked = None
    for path in paths:
        header = spark.read.option("header", "true").csv(path).columns
        text = read_csv_text(spark, path, header)
        typed = text.select(*[F.when(F.col(c) != "", F.col(c)).cast(PAY_FILE_TYPES.get(c, "string")).alias(c)
                              for c in header], "source_file")
        stacked = typed if stacked is None else stacked.unionByName(typed, allowMissingColumns=True)
    return stacked


def agency_code():
    """The row's agency code: ``AgencyID``, or ``AgencyCode`` where the file renamed it."""
    return F.coalesce(F.col("AgencyID"), F.col("AgencyCode"))


def integrate_payroll(payroll: DataFrame) -> DataFrame:
    """One typed row per pay row; start dates read as M/d/yyyy (NULL when unreadable)."""
    renamed = [F.col(src).alias(dst) for src, dst in PAYROLL_RENAMES]
    start = F.try_to_timestamp(F.col("AgencyStartDate"), F.lit("M/d/yyyy")).cast("date")
    out = payroll.select(*renamed, agency_code().alias("agency_id"), start.alias("agency_start_date"))
    return out.select(*INTEGRATED_COLUMNS)


def payroll_stray_fiscal_years(payroll: DataFrame) -> DataFrame:
    """Rows whose fiscal year differs from the year their file is for."""
    file_year = F.regexp_extract("source_file", r"fy(\d{4})", 1).cast("int")
    rows = payroll.select("source_file", file_year.alias("file_year"), F.col("FiscalYear").alias("fiscal_year"))
    stray = rows.where(F.col("fiscal_year").isNull() | (F.col("fiscal_year") != F.col("file_year")))
    return stray.groupBy("source_file", "file_year", "fiscal_year").agg(F.count(F.lit(1)).alias("rows"))


def payroll_unknown_employees(payroll: DataFrame, employees: DataFrame) -> DataFrame:
    """Paid employee ids missing from the employee master, with their pay."""
    unknown = payroll.where(F.col("EmployeeID").isNotNull()).join(
        employees.select(F.col("employee_id").alias("EmployeeID")).distinct(), "EmployeeID", "left_anti")
    return unknown.groupBy(F.col("EmployeeID").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("pay_rows"),
        F.count_distinct("FiscalYear").alias("fiscal_years"),
        F.sum("RegularGrossPaid").cast("decimal(29,4)").alias("regular_gross_paid"))


def payroll_agency_name_mismatch(payroll: DataFrame, agencies: DataFrame) -> DataFrame:
    """Pay rows whose agency code names another agency in the master list, or none.

    Names are compared trimmed and case-insensitively.  The agency list is a
    small reference table with unique ids, so the join cannot multiply rows.
    """
    rows = payroll.select("source_file", agency_code().alias("agency_id"), F.col("AgencyName").alias("pay_name"))
    counted = rows.groupBy("source_file", "agency_id", "pay_name").agg(F.count(F.lit(1)).alias("rows"))
    master = agencies.select("agency_id", F.col("agency_name").alias("master_name"))
    joined = counted.join(master, "agency_id", "left")
    differs = (F.col("master_name").isNull()
               | (F.lower(F.trim(F.col("master_name"))) != F.lower(F.trim(F.col("pay_name")))))
    return joined.where(differs).select("source_file", "agency_id", "pay_name", "master_name", "rows")


def payroll_agency_year_totals(integrated: DataFrame) -> DataFrame:
    """Headcount and pay per fiscal year and agency of the integrated payroll."""
    totals = integrated.groupBy("fiscal_year", "agency_id").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.sum("regular_gross_paid").cast("decimal(29,4)").alias("regular_gross_paid"),
        F.sum("total_ot_paid").cast("decimal(29,4)").alias("total_ot_paid"),
        F.sum("total_other_pay").cast("decimal(29,4)").alias("total_other_pay"),
        F.sum("ot_hours").cast("decimal(20,2)").alias("ot_hours"))
    total = (F.col("regular_gross_paid") + F.col("total_ot_paid") + F.col("total_other_pay")).cast("decimal(31,4)")
    return totals.withColumn("total_paid", total)


def payroll_integration_load(spark: SparkSession, payroll: DataFrame, employees: DataFrame,
                             database: str = "payroll", fmt: str = "parquet") -> DataFrame:
    """Write the integrated pay table and its two checks; return the written table.

    ``pay`` holds one typed row per pay row; ``stray_fiscal_years`` and
    ``unknown_employees`` hold the check results.
    """
    from lakeloom.sources.writers import overwrite_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    overwrite_table(integrate_payroll(payroll), f"{database}.pay", fmt)
    overwrite_table(payroll_stray_fiscal_years(payroll), f"{database}.stray_fiscal_years", fmt)
    overwrite_table(payroll_unknown_employees(payroll, employees), f"{database}.unknown_employees", fmt)
    return spark.table(f"{database}.pay")


# Entry points: (spark, data folder) -> DataFrame.

def payroll_integration_load_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_integration_load(spark, read_table(spark, root, "payroll"), read_table(spark, root, "employees"))


def payroll_integration_query(spark: SparkSession, root: str) -> DataFrame:
    return integrate_payroll(read_table(spark, root, "payroll"))


def payroll_stray_fiscal_years_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_stray_fiscal_years(read_table(spark, root, "payroll"))


def payroll_unknown_employees_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_unknown_employees(read_table(spark, root, "payroll"), read_table(spark, root, "employees"))


def payroll_agency_name_mismatch_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_agency_name_mismatch(read_table(spark, root, "payroll"), read_table(spark, root, "agencies"))


def payroll_agency_year_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_agency_year_totals(integrate_payroll(read_table(spark, root, "payroll")))


# DuckDB statements, used as test oracles.
PAYROLL_INTEGRATION_SQL = """
SELECT FiscalYear AS fiscal_year, PayrollNumber AS payroll_number, coalesce(AgencyID, AgencyCode) AS agency_id,
  AgencyName AS agency_name, EmployeeID AS employee_id, LastName AS last_name, FirstName AS first_name,
  CAST(try_strptime(AgencyStartDate, '%-m/%-d/%Y') AS DATE) AS agency_start_date,
  WorkLocationBorough AS work_location_borough, TitleCode AS title_code, TitleDescription AS title_description,
  LeaveStatusasofJune30 AS leave_status, BaseSalary AS base_salary, PayBasis AS pay_basis,
  RegularHours AS regular_hours, RegularGrossPaid AS regular_gross_paid, OTHours AS ot_hours,
  TotalOTPaid AS total_ot_paid, TotalOtherPay AS total_other_pay, source_file
FROM payroll
"""

PAYROLL_STRAY_FISCAL_YEARS_SQL = """
SELECT source_file, CAST(regexp_extract(source_file, 'fy(\\d{4})', 1) AS INTEGER) AS file_year,
  FiscalYear AS fiscal_year, CAST(count(*) AS BIGINT) AS rows
FROM payroll
WHERE FiscalYear IS NULL OR FiscalYear <> CAST(regexp_extract(source_file, 'fy(\\d{4})', 1) AS INTEGER)
GROUP BY 1, 2, 3
"""

PAYROLL_UNKNOWN_EMPLOYEES_SQL = """
SELECT EmployeeID AS employee_id, CAST(count(*) AS BIGINT) AS pay_rows,
  CAST(count(DISTINCT FiscalYear) AS BIGINT) AS fiscal_years,
  CAST(sum(RegularGrossPaid) AS DECIMAL(29,4)) AS regular_gross_paid
FROM payroll WHERE EmployeeID IS NOT NULL
  AND EmployeeID NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
GROUP BY EmployeeID
"""

PAYROLL_AGENCY_NAME_MISMATCH_SQL = """
SELECT p.source_file, coalesce(p.AgencyID, p.AgencyCode) AS agency_id, p.AgencyName AS pay_name,
  a.agency_name AS master_name, CAST(count(*) AS BIGINT) AS rows
FROM payroll p LEFT JOIN agencies a ON a.agency_id = coalesce(p.AgencyID, p.AgencyCode)
WHERE a.agency_name IS NULL OR lower(trim(a.agency_name)) <> lower(trim(p.AgencyName))
GROUP BY 1, 2, 3, 4
"""

PAYROLL_AGENCY_YEAR_TOTALS_SQL = """
SELECT FiscalYear AS fiscal_year, coalesce(AgencyID, AgencyCode) AS agency_id,
  CAST(count(DISTINCT EmployeeID) AS BIGINT) AS employees,
  CAST(sum(RegularGrossPaid) AS DECIMAL(29,4)) AS regular_gross_paid,
  CAST(sum(TotalOTPaid) AS DECIMAL(29,4)) AS total_ot_paid,
  CAST(sum(TotalOtherPay) AS DECIMAL(29,4)) AS total_other_pay,
  CAST(sum(OTHours) AS DECIMAL(20,2)) AS ot_hours,
  CAST(sum(RegularGrossPaid) + sum(TotalOTPaid) + sum(TotalOtherPay) AS DECIMAL(31,4)) AS total_paid
FROM payroll GROUP BY 1, 2
"""
