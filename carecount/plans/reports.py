"""Report jobs: each reads the star from a tables folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls, as
``job(spark, tables_dir)``. They hold the report parameters' defaults;
the operators they call take DataFrames and plain arguments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carecount.operators import clean, describe, search, validate
from carecount.sources.tables import read_star, read_table


def _visits(spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Fact rows, of the months that overlap [start, end] if either is given."""
    visits = read_table(spark, tables_dir, "visits")
    if start is None and end is None:
        return visits
    return search.filter_period(visits, start or date.min, end or date.max)


# Descriptive reports


def visit_totals(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.visit_totals(_visits(spark, tables_dir, start, end))


def visits_by_sex(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.visits_by_sex(_visits(spark, tables_dir, start, end))


def visits_by_age(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.visits_by_age(_visits(spark, tables_dir, start, end))


def demographics(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.demographics(_visits(spark, tables_dir, start, end))


def visits_by_region(
    spark: SparkSession, tables_dir: str, limit: int = 10, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.visits_by_region(_visits(spark, tables_dir, start, end), limit)


def approx_visits_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.approx_visits_by_region(_visits(spark, tables_dir))


def visits_by_service(
    spark: SparkSession, tables_dir: str, limit: int = 10, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.visits_by_service(
        _visits(spark, tables_dir, start, end), read_table(spark, tables_dir, "services"), limit
    )


def approx_median_visit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.approx_median_visit_count(_visits(spark, tables_dir))


def trend_monthly(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.trend(_visits(spark, tables_dir, start, end), "mes")


def trend_quarterly(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.trend(_visits(spark, tables_dir, start, end), "trimestre")


def trend_yearly(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.trend(_visits(spark, tables_dir, start, end), "año")


def overview(
    spark: SparkSession, tables_dir: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    return describe.overview(_visits(spark, tables_dir), start, end)


def estimated_cost(spark: SparkSession, tables_dir: str, unit_cost: float = describe.UNIT_COST) -> DataFrame:
    return describe.estimated_cost(_visits(spark, tables_dir), unit_cost)


def top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.top_regions(_visits(spark, tables_dir))


def period_reports(
    spark: SparkSession, tables_dir: str, start: date = date(2024, 1, 1), end: date = date(2024, 12, 31)
) -> DataFrame:
    return describe.period_reports(_visits(spark, tables_dir, start, end), read_table(spark, tables_dir, "services"))


def facility_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return describe.facility_share(star.visits, star.facilities)


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe.late_loads(_visits(spark, tables_dir))


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return describe.display_labels(star.visits, star.facilities, star.services)


# Filters and search


def filter_visits(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = 2024,
    region: str | None = "CAPITAL",
    sex: str | None = "FEMENINO",
    **others,
) -> DataFrame:
    return search.filter_visits(_visits(spark, tables_dir), year=year, region=region, sex=sex, **others)


def filter_period(
    spark: SparkSession,
    tables_dir: str,
    start: date = date(2023, 3, 15),
    end: date = date(2024, 2, 10),
) -> DataFrame:
    return search.filter_period(_visits(spark, tables_dir), start, end)


def filter_age(spark: SparkSession, tables_dir: str, min_age: int = 10, max_age: int = 25) -> DataFrame:
    return search.filter_age(_visits(spark, tables_dir), min_age, max_age)


def search_visits(
    spark: SparkSession,
    tables_dir: str,
    region_term: str | None = "cap",
    category_term: str | None = None,
    plan_term: str | None = None,
    sex: str | None = "F",
) -> DataFrame:
    star = read_star(spark, tables_dir)
    return search.search_visits(
        star.visits, star.plans, star.facilities, star.services,
        region_term, category_term, plan_term, sex,
    )


def search_page(
    spark: SparkSession,
    tables_dir: str,
    region_term: str | None = "cap",
    category_term: str | None = None,
    plan_term: str | None = None,
    sex: str | None = "F",
    skip: int = 200,
    limit: int = 100,
) -> DataFrame:
    rows = search_visits(spark, tables_dir, region_term, category_term, plan_term, sex)
    return search.paginate(rows, skip, limit)


# Cleaning


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_duplicate_rows(_visits(spark, tables_dir))


def keep_valid_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.keep_valid_ranges(_visits(spark, tables_dir))


def normalize_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_sex(_visits(spark, tables_dir))


def normalize_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_geography(_visits(spark, tables_dir))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.impute_mode(_visits(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.impute_median(_visits(spark, tables_dir))


def clean_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_visits(_visits(spark, tables_dir))


# Validation


def validate_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_visits(_visits(spark, tables_dir))


def validate_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_facilities(read_table(spark, tables_dir, "facilities"))


def validate_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_services(read_table(spark, tables_dir, "services"))


def validate_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_plans(read_table(spark, tables_dir, "plans"))


def validate_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validate_scenarios(read_table(spark, tables_dir, "scenarios")).drop(
        "lag_1", "rolling_mean_3", "rolling_mean_6"
    )


def check_integrity(spark: SparkSession, tables_dir: str, fail_on: tuple[str, ...] = ()) -> DataFrame:
    star = read_star(spark, tables_dir)
    report = validate.check_integrity(star.visits, star.facilities, star.services, star.plans)
    return validate.assert_integrity(report, fail_on)
