"""Aggregate expressions over offers, shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def n_offers() -> Column:
    """Count the offers in a group, assuming one row per offer."""
    return count("*").alias("n_offers")


def total(column: str) -> Column:
    """Sum a count column, keeping its name. Returns 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0)).alias(column)


def pay_totals() -> list[Column]:
    """Return the counts and salary sum of a group. Unlike an average, these can be re-aggregated."""
    salary = col("salary_equiv_monthly")
    return [
        n_offers(),
        count(salary).alias("n_salaries"),
        F.sum(salary).alias("salary_sum"),
    ]


def pay_summary() -> list[Column]:
    """Roll up ``pay_totals`` rows into counts and an average salary."""
    avg_salary = try_divide(F.sum("salary_sum"), F.sum("n_salaries"))
    return [total("n_offers"), total("n_salaries"), avg_salary.alias("avg_salary")]
