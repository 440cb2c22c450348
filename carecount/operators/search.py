"""Row filters and the visit search with paging.

Filters are plain predicates, so Catalyst pushes them into the Parquet scan;
period filters also bound ``year`` so that a table partitioned by year is
pruned to the folders in range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecount.functions.age import MAX_AGE, band_limits
from carecount.functions.calendar import period_key
from carecount.functions.text import normalize_sex
from carecount.operators.lookup import lookup

FILTER_COLUMNS = (
    "year",
    "month",
    "region",
    "province",
    "district",
    "sex",
    "age_group",
    "plan_id",
    "facility_id",
    "service_id",
)

SEARCH_COLUMNS = (
    "visit_id",
    "year",
    "month",
    "region",
    "sex",
    "age_group",
    "visit_count",
    "plan_name",
    "facility_name",
    "service_name",
    "service_category",
    "facility_province",
    "facility_district",
)

MAX_PAGE = 1000


def filter_visits(visits: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal every given value exactly; None means no filter."""
    unknown = set(equals) - set(FILTER_COLUMNS)
    if unknown:
        raise ValueError(f"cannot filter on {sorted(unknown)}")
    cond = F.lit(True)
    for name, value in equals.items():
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return visits.where(cond)


def filter_period(visits: DataFrame, start: date, end: date) -> DataFrame:
    """Rows whose month overlaps [start, end], both ends inclusive."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    lo = start.year * 100 + start.month
    hi = end.year * 100 + end.month
    return visits.where(
        F.col("year").between(start.year, end.year)
        & F.col("month").between(1, 12)
        & period_key("year", "month").between(lo, hi)
    )


def filter_age(visits: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Rows whose age band ('a-b' or 'a+') overlaps [min_age, max_age]."""
    if not (0 <= min_age <= MAX_AGE and 0 <= max_age <= MAX_AGE):
        raise ValueError(f"ages must lie in 0 to {MAX_AGE}")
    if min_age > max_age:
        raise ValueError(f"min_age {min_age} is above max_age {max_age}")
    lo, hi = band_limits("age_group")
    return visits.where((lo <= F.lit(max_age)) & (hi >= F.lit(min_age)))


def _contains(col: str, term: str):
    """Case-insensitive substring test in which '%' and '_' act as wildcards."""
    return F.col(col).ilike(f"%{term}%")


def search_visits(
    visits: DataFrame,
    plans: DataFrame,
    facilities: DataFrame,
    services: DataFrame,
    region_term: str | None = None,
    category_term: str | None = None,
    plan_term: str | None = None,
    sex: str | None = None,
) -> DataFrame:
    """Visits joined to their three dimensions and filtered by the given terms.

    Empty or absent terms do not filter. Region matches the fact's own region;
    sex is normalised on both sides, so 'F', ' f ' and 'femenino' agree.
    The fact-side filters run before the joins.
    """
    if region_term:
        visits = visits.where(_contains("region", region_term))
    if sex:
        visits = visits.where(normalize_sex("sex") == normalize_sex(F.lit(sex)))
    dim_plans = plans.select("plan_id", "plan_name")
    if plan_term:
        dim_plans = dim_plans.where(_contains("plan_name", plan_term))
    dim_services = services.select("service_id", "service_name", "service_category")
    if category_term:
        dim_services = dim_services.where(_contains("service_category", category_term))
    dim_facilities = facilities.select(
        "facility_id", "facility_name", "facility_province", "facility_district"
    )
    joined = lookup(visits, dim_plans, "plan_id", fixed_size=True)
    joined = lookup(joined, dim_services, "service_id", fixed_size=True)
    joined = lookup(joined, dim_facilities, "facility_id")
    return joined.select(*SEARCH_COLUMNS)


def paginate(rows: DataFrame, skip: int = 0, limit: int = 100, order: str = "visit_id") -> DataFrame:
    """One page of ``rows`` in ``order``, with the paging metadata on every row.

    The page is a top-k with an offset (each task keeps at most skip + limit
    rows); the total is a scalar subquery over the same rows.
    """
    if skip < 0:
        raise ValueError("skip must be at least 0")
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must lie in 1 to {MAX_PAGE}")
    total = rows.select(F.count(F.lit(1))).scalar()
    page = rows.orderBy(order).offset(skip).limit(limit)
    return page.select(
        "*",
        total.cast("long").alias("total"),
        F.lit(skip // limit + 1).cast("int").alias("page"),
        F.ceil(total / F.lit(limit)).cast("int").alias("pages"),
        (F.lit(skip + limit) < total).alias("has_next"),
        F.lit(skip > 0).alias("has_previous"),
    )
