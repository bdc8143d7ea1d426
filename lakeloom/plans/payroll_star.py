"""The payroll warehouse: agencies, employees and titles linked to every row of pay.

Master lists lack many of the people and some of the agencies that pay
rows name.  A plain load would either drop that pay or leave it
without a partner.  Here such ids become dimension rows of their own, named as in
the pay files and marked ``is_added``, so every row of pay finds its agency,
employee and title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans.payroll import integrate_payroll
from lakeloom.sources.writers import new_version_folder, publish_version, write_version
from lakeloom.tables import read_table


def with_members_from_facts(master: DataFrame, facts: DataFrame, key: str, names: list[str]) -> DataFrame:
    """One row per key of ``master``, and one, marked ``is_added``, per further key of ``facts``.

    Both have the columns ``key`` and ``names``.  Where a key has several names the least
    counts, so the result doesn't depend on the order of rows.  NULL is no key.
    """
    def one_each(rows: DataFrame, added: bool) -> DataFrame:
        named = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*names)).alias("named"))
        return named.select(key, *(F.col(f"named.{n}").alias(n) for n in names), F.lit(added).alias("is_added"))

    known = one_each(master, False)
    return known.unionByName(one_each(facts, True).join(known.select(key), key, "left_anti"))


def payroll_star(payroll: DataFrame, employees: DataFrame, agencies: DataFrame) -> dict[str, DataFrame]:
    """The four tables by name; ``pay`` keeps every pay row, repeated ones too."""
    pay = integrate_payroll(payroll)
    people = employees.select("employee_id", F.col("LastName").alias("last_name"), F.col("FirstName").alias("first_name"))
    return {
        "agencies": with_members_from_facts(agencies, pay, "agency_id", ["agency_name"]),
        "employees": with_members_from_facts(people, pay, "employee_id", ["last_name", "first_name"]),
        "titles": pay.select("title_code", "title_description").distinct(),
        "pay": pay,
    }


def payroll_star_load(spark: SparkSession, payroll: DataFrame, employees: DataFrame, agencies: DataFrame,
                      database: str = "payroll_star") -> DataFrame:
    """Write the star and return how many rows each table has, and how many of them were added.

    All tables are written before the first is replaced, so a run that fails leaves the
    earlier star readable, and a rerun gives the same tables.
    """
    folder = new_version_folder(spark, database)
    tables = write_version(spark, payroll_star(payroll, employees, agencies), folder)
    publish_version(spark, database, folder, tables)
    counts = [table.select(F.lit(name).alias("table_name"), (F.col("is_added") if "is_added" in table.columns else F.lit(False)).alias("is_added"))
              for name, table in tables.items()]
    stacked = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(stacked, "table_name", "left").groupBy("table_name").agg(
        F.count("is_added").alias("row_count"), F.count_if("is_added").alias("added_rows"))


# Entry point: (spark, data folder) -> DataFrame.

def payroll_star_load_query(spark: SparkSession, root: str) -> DataFrame:
    return payroll_star_load(spark, *(read_table(spark, root, name) for name in ("payroll", "employees", "agencies")))


# DuckDB statement, used as a test oracle.
PAYROLL_STAR_LOAD_SQL = """
WITH pay AS (SELECT *, coalesce(AgencyID, AgencyCode) AS agency FROM payroll),
new_agencies AS (SELECT DISTINCT agency FROM pay WHERE agency IS NOT NULL AND agency NOT IN (SELECT agency_id FROM agencies WHERE agency_id IS NOT NULL)),
new_employees AS (SELECT DISTINCT EmployeeID FROM pay WHERE EmployeeID NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
SELECT 'agencies' AS table_name, (SELECT count(DISTINCT agency_id) FROM agencies) + (SELECT count(*) FROM new_agencies) AS row_count,
  (SELECT count(*) FROM new_agencies) AS added_rows
UNION ALL SELECT 'employees', (SELECT count(DISTINCT employee_id) FROM employees) + (SELECT count(*) FROM new_employees), (SELECT count(*) FROM new_employees)
UNION ALL SELECT 'titles', (SELECT count(*) FROM (SELECT DISTINCT TitleCode, TitleDescription FROM payroll)), 0
UNION ALL SELECT 'pay', (SELECT count(*) FROM payroll), 0
"""
