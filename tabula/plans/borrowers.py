"""Borrower register cleaning for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions.text import normalize_state
from tabula.sources.tables import read_table

# Income at or above this value is a placeholder for "unknown".
INCOME_PLACEHOLDER = 9999999.99
AGE_REFERENCE_DATE = "2025-01-31"

BORROWER_PROFILE_CLEAN_SQL = """
SELECT customer_id,
       CASE WHEN regexp_full_match(upper(trim(home_state)), '[A-Z]{2}') THEN upper(trim(home_state)) END AS home_state,
       CASE WHEN monthly_income > 0 AND monthly_income < 9999999.99 THEN monthly_income END AS monthly_income,
       employer_sector,
       CAST(2025 - year(birth_date) - CASE WHEN strftime(birth_date, '%m%d') > '0131' THEN 1 ELSE 0 END AS INT)
         AS age_years
FROM borrowers
"""


def whole_years(birth: F.Column, on: str) -> F.Column:
    """Whole years completed from ``birth`` to the date ``on``."""
    ref = F.lit(on).cast("date")
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth)))
    return (F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def borrower_profile_clean(spark: SparkSession, sf_dir: str, on: str = AGE_REFERENCE_DATE) -> DataFrame:
    """Normalised state code, placeholder incomes removed, age in whole years."""
    b = read_table(spark, sf_dir, "borrowers")
    income = F.col("monthly_income")
    return b.select(
        "customer_id",
        normalize_state(F.col("home_state")).alias("home_state"),
        F.when((income > 0) & (income < INCOME_PLACEHOLDER), income).alias("monthly_income"),
        "employer_sector",
        whole_years(F.col("birth_date"), on).alias("age_years"),
    )
