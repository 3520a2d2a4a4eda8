"""Staff: department names for employees, headcounts and lookup validation.

Department ids are compared as exact text ('07' is not '7'); for a repeated id
the line with the greatest line_no wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.formats import tab_line
from tallyframe.operators.joins import broadcast_if_small, last_row_per_key, lookup_join_strict
from tallyframe.sources.sinks import write_lines
from tallyframe.sources.tables import read_table
from tallyframe.sources.text import scan_delimited


def department_lookup_last_wins(departments: DataFrame) -> DataFrame:
    """One row per department id: name and line_no of its last line, and the
    number of lines with that id."""
    win = F.max(F.struct(F.col("line_no").alias("_o"), F.col("dept_name").alias("dept_name")))
    return departments.groupBy("dept_id").agg(win.alias("_w"), F.count(F.lit(1)).alias("n_lines")).select(
        "dept_id", F.col("_w.dept_name").alias("dept_name"), F.col("_w._o").alias("line_no"), "n_lines"
    )


def employee_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Department name of every employee row, repeats included. An empty
    department list, or an employee whose department id is null or unknown,
    fails the job (also when only a count is asked)."""
    lookup = last_row_per_key(departments, "dept_id", "line_no", ["dept_name"]).select("dept_id", "dept_name")
    joined = lookup_join_strict(employees.select("employee", "dept_id"), lookup, "dept_id", "department", required=True)
    return joined.select("employee", "dept_name")


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee rows and distinct employee names per department, zero for unused ones."""
    lookup = last_row_per_key(departments, "dept_id", "line_no", ["dept_name"]).select("dept_id", "dept_name")
    counts = employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("employee").alias("n_employees")
    )
    out = lookup.join(counts, "dept_id", "left")
    return out.select(
        "dept_id", "dept_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_employees", F.lit(0)).alias("n_employees"),
    )


def employees_unknown_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employee entries whose department id is null or not in the department
    list, with how many rows carry each (employee, dept_id) pair."""
    known, _ = broadcast_if_small(departments.select("dept_id").distinct())
    unknown = employees.join(known, "dept_id", "left_anti")
    return unknown.groupBy("employee", "dept_id").agg(F.count(F.lit(1)).alias("n"))


def department_lookup_conflicts(departments: DataFrame) -> DataFrame:
    """Department ids whose lines give more than one distinct name: the names
    (sorted, as stored), their number, and the name that wins (last line)."""
    win = F.max(F.struct(F.col("line_no").alias("_o"), F.col("dept_name").alias("n")))
    per = departments.groupBy("dept_id").agg(
        F.sort_array(F.collect_set("dept_name")).alias("names"), win.alias("_w"), F.count(F.lit(1)).alias("n_lines")
    )
    return per.where(F.size("names") > 1).select(
        "dept_id", F.size("names").cast("bigint").alias("n_names"), "n_lines", "names", F.col("_w.n").alias("winning_name")
    )


def department_lookup_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return department_lookup_conflicts(read_table(spark, root, "departments"))


def employee_departments_query(spark: SparkSession, root: str) -> DataFrame:
    return employee_departments(read_table(spark, root, "employees"), read_table(spark, root, "departments"))


def department_lookup_last_wins_query(spark: SparkSession, root: str) -> DataFrame:
    return department_lookup_last_wins(read_table(spark, root, "departments"))


def department_headcount_query(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(read_table(spark, root, "employees"), read_table(spark, root, "departments"))


def employees_unknown_department_query(spark: SparkSession, root: str) -> DataFrame:
    return employees_unknown_department(read_table(spark, root, "employees"), read_table(spark, root, "departments"))


def _read(spark: SparkSession, path: str, dataset: str, with_position: bool = False) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return scan_delimited(spark, path, dataset, min_fields=2, with_position=with_position)


def write_employee_departments(spark: SparkSession, employees_path: str, departments_path: str, output_path: str) -> None:
    """Lines ``employee<TAB>dept_name``; fails on an unknown department, an
    empty department list or an existing output."""
    df = employee_departments(_read(spark, employees_path, "employees"), _read(spark, departments_path, "departments", True))
    write_lines(df, output_path, tab_line("employee", "dept_name"))
