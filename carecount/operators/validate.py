"""Table-wide rule checks for the star and the what-if scenarios.

Each validator checks every row at once and adds a sorted ``errors`` array
of the fields that break a rule, plus ``valid``. A null required field is
tested explicitly, because a comparison with null is null, not false. With
``partial`` the rows are updates that name only the fields they change, and a
null field passes; ``keep`` names the columns that come back with the errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecount.functions.text import error_list, normalize_sex, strip
from carecount.operators.lookup import small
from carecount.schemas import (
    AGE_GROUPS,
    FACILITY_CODE_WIDTH,
    FACILITY_LEVEL_WIDTH,
    FACILITY_LEVELS,
    FACILITY_NAME_WIDTH,
    FACT_YEARS,
    GEO_WIDTH,
    PLAN_DESCRIPTION_WIDTH,
    PLAN_NAME_WIDTH,
    PLAN_NAMES,
    SCENARIO_YEARS,
    SERVICE_CATEGORY_WIDTH,
    SERVICE_NAME_WIDTH,
    SEX_WIDTH,
    SEXES,
    AGE_WIDTH,
)

# Shortest accepted region text and shortest stripped name.
MIN_REGION = 3
MIN_NAME = 3
MIN_CODE = 3

# Level assumed when a scenario gives none, and category when it gives none.
DEFAULT_LEVEL = "I"
DEFAULT_CATEGORY = "GENERAL"


def _len(col: str) -> Column:
    return F.length(col)


def _too_long(col: str, width: int) -> Column:
    """Breaks when present and longer than ``width``; null passes."""
    return F.coalesce(_len(col) > width, F.lit(False))


def _with_errors(df: DataFrame, keep: Sequence[str], checks: list[tuple[str, Column]], *extra: Column, partial: bool = False) -> DataFrame:
    if partial:
        checks = [(field, F.col(field).isNotNull() & broken) for field, broken in checks]
    errors = error_list(checks)
    return df.select(*keep, errors.alias("errors"), (F.size(errors) == 0).alias("valid"), *extra)


def validate_visits(visits: DataFrame, partial: bool = False, keep: Sequence[str] = ("visit_id",)) -> DataFrame:
    """Fact rows against the fact schema rules, on values as stored."""
    checks = [
        ("year", ~F.col("year").between(*FACT_YEARS)),
        ("month", ~F.col("month").between(1, 12)),
        ("region", ~_len("region").between(MIN_REGION, GEO_WIDTH)),
        ("province", _too_long("province", GEO_WIDTH)),
        ("district", _too_long("district", GEO_WIDTH)),
        ("sex", ~F.col("sex").isin(*SEXES)),
        ("age_group", ~F.col("age_group").isin(*AGE_GROUPS)),
        ("visit_count", F.col("visit_count") < 0),
        ("plan_id", F.col("plan_id").isNull()),
        ("facility_id", F.col("facility_id").isNull()),
        ("service_id", F.col("service_id").isNull()),
    ]
    return _with_errors(visits, keep, checks, partial=partial)


def validate_facilities(facilities: DataFrame, partial: bool = False, keep: Sequence[str] = ("facility_id",)) -> DataFrame:
    """Facility rows against the facility rules, with the cleaned code and name."""
    code_bad = ~(
        _len("facility_code").between(MIN_CODE, FACILITY_CODE_WIDTH)
        & F.col("facility_code").rlike(r"^[A-Za-z0-9]+\z")
    )
    stripped_name = strip("facility_name")
    name_bad = ~((_len("facility_name") <= FACILITY_NAME_WIDTH) & (F.length(stripped_name) >= MIN_NAME))
    checks = [
        ("facility_code", code_bad),
        ("facility_name", name_bad),
        ("facility_level", ~F.col("facility_level").isin(*FACILITY_LEVELS)),
        ("facility_region", ~_len("facility_region").between(MIN_REGION, GEO_WIDTH)),
        ("facility_province", _too_long("facility_province", GEO_WIDTH)),
        ("facility_district", _too_long("facility_district", GEO_WIDTH)),
    ]
    return _with_errors(
        facilities,
        keep,
        checks,
        F.when(~F.coalesce(code_bad, F.lit(True)), F.upper("facility_code")).alias("clean_code"),
        F.when(~F.coalesce(name_bad, F.lit(True)), stripped_name).alias("clean_name"),
        partial=partial,
    )


def validate_services(services: DataFrame, partial: bool = False, keep: Sequence[str] = ("service_id",)) -> DataFrame:
    """Service rows against the service rules, with the cleaned name and category."""
    stripped_name = strip("service_name")
    name_bad = ~((_len("service_name") <= SERVICE_NAME_WIDTH) & (F.length(stripped_name) >= MIN_NAME))
    category_bad = _too_long("service_category", SERVICE_CATEGORY_WIDTH)
    stripped_category = strip("service_category")
    checks = [("service_name", name_bad), ("service_category", category_bad)]
    return _with_errors(
        services,
        keep,
        checks,
        F.when(~F.coalesce(name_bad, F.lit(True)), stripped_name).alias("clean_name"),
        F.when(~category_bad & (stripped_category != ""), stripped_category).alias("clean_category"),
        partial=partial,
    )


def validate_plans(
    plans: DataFrame, allowed: tuple[str, ...] = PLAN_NAMES, partial: bool = False, keep: Sequence[str] = ("plan_id",)
) -> DataFrame:
    """Plan rows: the name must be an allowed plan, the description short enough."""
    checks = [
        ("plan_name", ~F.col("plan_name").isin(*allowed)),
        ("plan_description", _too_long("plan_description", PLAN_DESCRIPTION_WIDTH)),
    ]
    return _with_errors(plans, keep, checks, partial=partial)


def validate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Normalise and check what-if scenarios before scoring.

    Output fields hold the normalised value, or null when the field fails.
    Optional history columns (lags and rolling means) are carried through.
    """
    sex = normalize_sex("sex")
    level = F.when(F.col("facility_level").isNull(), F.lit(DEFAULT_LEVEL)).otherwise(
        F.upper(strip("facility_level"))
    )
    category = F.coalesce(F.col("service_category"), F.lit(DEFAULT_CATEGORY))
    fields: dict[str, tuple[Column, Column]] = {
        "year": (F.col("year"), ~F.col("year").between(*SCENARIO_YEARS)),
        "month": (F.col("month"), ~F.col("month").between(1, 12)),
        "region": (F.col("region"), ~_len("region").between(MIN_REGION, GEO_WIDTH)),
        "age_group": (F.col("age_group"), F.col("age_group").isNull()),
        "sex": (sex, ~sex.isin(*SEXES)),
        "facility_level": (level, ~level.isin(*FACILITY_LEVELS)),
        "service_category": (category, F.lit(False)),
        "plan_name": (F.col("plan_name"), F.col("plan_name").isNull()),
    }
    checks = [(name, broken) for name, (_, broken) in fields.items()]
    errors = error_list(checks)
    extra = [c for c in ("lag_1", "rolling_mean_3", "rolling_mean_6") if c in scenarios.columns]
    return scenarios.select(
        "scenario_id",
        *[
            F.when(~F.coalesce(broken, F.lit(True)), value).alias(name)
            for name, (value, broken) in fields.items()
        ],
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        *extra,
    )


INTEGRITY_RULES = (
    "visits_id",
    "visits_required",
    "visits_width",
    "visits_plan_fk",
    "visits_facility_fk",
    "visits_service_fk",
    "facilities_id",
    "facilities_code_unique",
    "facilities_required",
    "facilities_width",
    "services_id",
    "services_name_unique",
    "services_required",
    "services_width",
    "plans_id",
    "plans_name_unique",
    "plans_required",
    "plans_width",
)


def _repeated(df: DataFrame, col: str, count_nulls: bool) -> Column:
    """Scalar: rows whose ``col`` is null (when counted) or occurs more than once.

    Grouping by the key first keeps the shuffle to one row per key.
    """
    per_key = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    broken = (F.col("n") > 1) & F.col(col).isNotNull()
    if count_nulls:
        broken = broken | F.col(col).isNull()
    return per_key.select(F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0))).scalar()


def _count_if(df: DataFrame, cond: Column) -> Column:
    return df.select(F.count_if(cond)).scalar()


def _orphans(visits: DataFrame, key: str, dim: DataFrame, fixed_size: bool) -> Column:
    """Scalar: fact rows whose key is present but has no dimension row.

    Facts are reduced to one row per key before the anti-join, so the
    dimension meets a small key list instead of every fact row.
    """
    per_key = visits.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(small(dim.select(key).distinct(), fixed_size), key, "left_anti")
    return missing.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def _any_null(*cols: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any_longer(widths: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, w in widths.items():
        cond = cond | _too_long(c, w)
    return cond


def check_integrity(visits: DataFrame, facilities: DataFrame, services: DataFrame, plans: DataFrame) -> DataFrame:
    """Violations of the star's key, uniqueness, not-null, width and foreign-key rules.

    One row per rule, always present, with the number of rows that break it.
    """
    values = {
        "visits_id": _repeated(visits, "visit_id", True),
        "visits_required": _count_if(
            visits,
            _any_null(
                "year", "month", "region", "sex", "age_group", "visit_count",
                "plan_id", "facility_id", "service_id",
            ),
        ),
        "visits_width": _count_if(
            visits,
            _any_longer(
                {"region": GEO_WIDTH, "province": GEO_WIDTH, "district": GEO_WIDTH,
                 "sex": SEX_WIDTH, "age_group": AGE_WIDTH}
            ),
        ),
        "visits_plan_fk": _orphans(visits, "plan_id", plans, True),
        "visits_facility_fk": _orphans(visits, "facility_id", facilities, False),
        "visits_service_fk": _orphans(visits, "service_id", services, True),
        "facilities_id": _repeated(facilities, "facility_id", True),
        "facilities_code_unique": _repeated(facilities, "facility_code", False),
        "facilities_required": _count_if(
            facilities, _any_null("facility_code", "facility_name", "facility_level", "facility_region")
        ),
        "facilities_width": _count_if(
            facilities,
            _any_longer(
                {"facility_code": FACILITY_CODE_WIDTH, "facility_name": FACILITY_NAME_WIDTH,
                 "facility_level": FACILITY_LEVEL_WIDTH, "facility_region": GEO_WIDTH,
                 "facility_province": GEO_WIDTH, "facility_district": GEO_WIDTH}
            ),
        ),
        "services_id": _repeated(services, "service_id", True),
        "services_name_unique": _repeated(services, "service_name", False),
        "services_required": _count_if(services, _any_null("service_name")),
        "services_width": _count_if(
            services,
            _any_longer({"service_name": SERVICE_NAME_WIDTH, "service_category": SERVICE_CATEGORY_WIDTH}),
        ),
        "plans_id": _repeated(plans, "plan_id", True),
        "plans_name_unique": _repeated(plans, "plan_name", False),
        "plans_required": _count_if(plans, _any_null("plan_name")),
        "plans_width": _count_if(plans, _any_longer({"plan_name": PLAN_NAME_WIDTH})),
    }
    stacked = F.array(
        *[F.struct(F.lit(r).alias("rule"), values[r].cast("long").alias("violations")) for r in INTEGRITY_RULES]
    )
    return visits.sparkSession.range(1).select(F.inline(stacked))


def assert_integrity(report: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Fail when any of ``rules`` has violations in a ``check_integrity`` report."""
    if rules:
        broken = report.where(F.col("rule").isin(*rules) & (F.col("violations") > 0)).collect()
        if broken:
            detail = ", ".join(f"{r['rule']}={r['violations']}" for r in broken)
            raise ValueError(f"integrity rules broken: {detail}")
    return report
