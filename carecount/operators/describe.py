"""Descriptive reports over the fact table.

A fact row is already an aggregate: it carries a visit count, so every total
is ``sum(visit_count)``, never ``count(*)``. Groups are taken as stored (no
trimming or case folding) and a null value forms its own group, unless a
report says otherwise. All reports are plain aggregations: Spark runs a
partial aggregate in every scan task and merges the small partial results
after one shuffle, so a hot facility or region costs no more than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecount.functions.text import blank_to_null
from carecount.operators.search import filter_period
from carecount.operators.lookup import lookup

# Cost of one visit used by the flat-rate cost estimate.
UNIT_COST = 150.0

# Category shown for a service with no category.
NO_CATEGORY = "Sin categoría"


def total_visits(col: str = "visit_count") -> Column:
    """Sum of visit counts, nulls ignored, 0 when none is present."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("total_visits")


def visit_totals(visits: DataFrame) -> DataFrame:
    """Rows, total visits, distinct (year, month) periods and the average per period."""
    agg = visits.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        total_visits(),
        F.count_distinct(F.struct("year", "month")).cast("long").alias("months"),
    )
    return agg.withColumn(
        "monthly_average",
        F.when(F.col("months") > 0, F.col("total_visits") / F.col("months")).otherwise(F.lit(0.0)),
    )


def visits_by(visits: DataFrame, column: str) -> DataFrame:
    """Total visits per stored value of one column."""
    return visits.groupBy(column).agg(total_visits())


def visits_by_sex(visits: DataFrame) -> DataFrame:
    return visits_by(visits, "sex")


def visits_by_age(visits: DataFrame) -> DataFrame:
    return visits_by(visits, "age_group")


def demographics(visits: DataFrame) -> DataFrame:
    """Age-group totals and sex totals from one scan, as (dimension, value, total)."""
    sets = visits.groupingSets([["age_group"], ["sex"]], "age_group", "sex").agg(
        total_visits(), F.grouping("age_group").alias("_g_age")
    )
    by_age = F.col("_g_age") == 0
    return sets.select(
        F.when(by_age, F.lit("age_group")).otherwise(F.lit("sex")).alias("dimension"),
        F.when(by_age, F.col("age_group")).otherwise(F.col("sex")).alias("value"),
        "total_visits",
    )


def visits_by_region(visits: DataFrame, limit: int | None = 10) -> DataFrame:
    """Total visits and distinct facilities per region; the top ``limit`` by total.

    Ties go to the smaller region, null last. ``limit=None`` keeps every region.
    The distinct count is planned as a partial aggregate on (region, facility),
    so the shuffle carries distinct pairs, not rows.
    """
    out = visits.groupBy("region").agg(
        total_visits(), F.count_distinct("facility_id").cast("long").alias("facility_count")
    )
    if limit is None:
        return out
    return out.orderBy(F.desc("total_visits"), F.asc_nulls_last("region")).limit(limit)


def approx_visits_by_region(visits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact totals with an approximate distinct facility count per region.

    A HyperLogLog sketch per region merges in fixed memory (about 0.8%
    relative error at ``lg_k = 14``); small counts are exact because the
    sketch keeps individual hashes until it fills.
    """
    return visits.groupBy("region").agg(
        total_visits(),
        F.hll_sketch_estimate(F.hll_sketch_agg("facility_id", lg_k))
        .cast("double")
        .alias("approx_facility_count"),
    )


def visits_by_service(visits: DataFrame, services: DataFrame, limit: int | None = 10) -> DataFrame:
    """Total visits per service with its name and category; the top ``limit``.

    Visits are aggregated by service id first, so only one row per service
    meets the dimension join. Rows without a services row and unused services
    drop out. A null or empty category shows as 'Sin categoría'.
    """
    per_service = visits.groupBy("service_id").agg(total_visits())
    dim = services.select(
        "service_id",
        "service_name",
        F.coalesce(blank_to_null("service_category"), F.lit(NO_CATEGORY)).alias("service_category"),
    )
    out = lookup(per_service, dim, "service_id", "inner", fixed_size=True).select(
        "service_id", "service_name", "service_category", "total_visits"
    )
    if limit is None:
        return out
    return out.orderBy(F.desc("total_visits"), F.asc("service_id")).limit(limit)


def approx_median_visit_count(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median visit count per service.

    ``percentile_approx`` keeps a fixed-size summary per group, so no group is
    ever sorted; its rank error is at most rows / ``accuracy``.
    """
    return visits.groupBy("service_id").agg(
        F.count("visit_count").cast("long").alias("rows"),
        F.percentile_approx("visit_count", 0.5, accuracy).cast("double").alias("approx_median"),
    )


GRAINS = {"mes": "month", "trimestre": "quarter", "año": "year"}


def trend(visits: DataFrame, grain: str = "mes") -> DataFrame:
    """Visit totals per period, ordered by period; empty periods are not filled.

    ``grain`` is 'mes' (YYYY-MM), 'trimestre' (YYYY-Qn, n = ceil(month / 3))
    or 'año' (YYYY). Any other grain is an error.
    """
    if grain == "mes":
        keys = [F.col("year"), F.col("month").alias("_p")]
        label = F.format_string("%d-%02d", F.col("year"), F.col("_p"))
    elif grain == "trimestre":
        keys = [F.col("year"), F.ceil(F.col("month") / 3).cast("int").alias("_p")]
        label = F.format_string("%d-Q%d", F.col("year"), F.col("_p"))
    elif grain == "año":
        keys = [F.col("year"), F.lit(0).alias("_p")]
        label = F.col("year").cast("string")
    else:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAINS)}")
    return (
        visits.groupBy(*keys)
        .agg(total_visits())
        .orderBy("year", "_p")
        .select(label.alias("period"), F.lit(grain).alias("period_type"), "total_visits")
    )


def period_reports(visits: DataFrame, services: DataFrame, unit_cost: float = UNIT_COST) -> DataFrame:
    """Totals and cost per value of every report, with each region's distinct facilities.

    Reports are region, sex, age_group and service, and the periods mes, trimestre
    and año. Values are as stored, null among them; visits without a service row
    count in all reports but service. Each visit enters every report in one scan,
    and the shuffle carries totals per report, value and facility.
    """
    year, month = F.col("year"), F.col("month")
    values = {
        "region": F.col("region"),
        "sex": F.col("sex"),
        "age_group": F.col("age_group"),
        "service": F.col("service_name"),
        "mes": F.format_string("%d-%02d", year, month),
        "trimestre": F.format_string("%d-Q%d", year, F.ceil(month / 3).cast("int")),
        "año": year.cast("string"),
    }
    entries = F.array(*[F.struct(F.lit(name).alias("report"), value.alias("value")) for name, value in values.items()])
    named = visits.join(services.select("service_id", "service_name"), "service_id", "left")
    rows = named.select(F.explode(entries).alias("entry"), "visit_count", "facility_id").select("entry.*", "visit_count", "facility_id")
    facility = F.when(F.col("report") == "region", F.col("facility_id"))
    return (
        rows.where("report != 'service' or value is not null")
        .groupBy("report", "value")
        .agg(total_visits(), F.count_distinct(facility).alias("facilities"))
        .select(
            "report",
            "value",
            "total_visits",
            (F.col("total_visits") * F.lit(unit_cost)).alias("estimated_cost"),
            F.when(F.col("report") == "region", F.col("facilities")).alias("facility_count"),
        )
    )


def top_regions(visits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` regions with the most visits, ranked; ties to the smaller region."""
    top = (
        visits.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(total_visits())
        .orderBy(F.desc("total_visits"), F.asc("region"))
        .limit(n)
    )
    # The window runs over at most n rows, after the top-k cut.
    rank = F.row_number().over(Window.orderBy(F.desc("total_visits"), F.asc("region")))
    return top.withColumn("rank", rank.cast("int"))


def estimated_cost(visits: DataFrame, unit_cost: float = UNIT_COST, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Total visits and their flat-rate cost per group."""
    return (
        visits.groupBy(*by)
        .agg(total_visits())
        .withColumn("estimated_cost", F.col("total_visits") * F.lit(float(unit_cost)))
    )


def overview(visits: DataFrame, start: date | None = None, end: date | None = None, top_n: int = 5) -> DataFrame:
    """The general statistics record, from a single scan of the facts.

    One grouping-sets aggregate yields the grand total, the per-period,
    per-sex, per-age and per-region totals; a final global aggregate over
    that small result folds them into one row. The result is one row even
    for empty input: 0, 0.0, empty maps and an empty list.
    """
    if start is not None or end is not None:
        visits = filter_period(visits, start or date(1, 1, 1), end or date(9999, 12, 31))
    sets = visits.groupingSets(
        [["sex"], ["age_group"], ["region"], ["year", "month"], []],
        "sex",
        "age_group",
        "region",
        "year",
        "month",
    ).agg(
        total_visits(),
        F.grouping("sex").alias("g_sex"),
        F.grouping("age_group").alias("g_age"),
        F.grouping("region").alias("g_region"),
        F.grouping("year").alias("g_year"),
    )
    is_sex = (F.col("g_sex") == 0) & F.col("sex").isNotNull()
    is_age = (F.col("g_age") == 0) & F.col("age_group").isNotNull()
    is_region = (F.col("g_region") == 0) & F.col("region").isNotNull()
    is_period = F.col("g_year") == 0
    is_all = (F.col("g_sex") + F.col("g_age") + F.col("g_region") + F.col("g_year")) == 4
    folded = sets.agg(
        F.coalesce(F.max(F.when(is_all, F.col("total_visits"))), F.lit(0)).cast("long").alias("total_visits"),
        F.count_if(is_period).alias("_months"),
        F.map_from_entries(F.collect_list(F.when(is_sex, F.struct("sex", "total_visits")))).alias("by_sex"),
        F.map_from_entries(F.collect_list(F.when(is_age, F.struct("age_group", "total_visits")))).alias("by_age"),
        F.collect_list(F.when(is_region, F.struct((-F.col("total_visits")).alias("k"), "region", "total_visits"))).alias("_regions"),
    )
    top = F.transform(
        F.slice(F.array_sort(F.col("_regions")), 1, top_n),
        lambda r: F.struct(r["region"].alias("region"), r["total_visits"].alias("total_visits")),
    )
    return folded.select(
        "total_visits",
        F.when(F.col("_months") > 0, F.col("total_visits") / F.col("_months")).otherwise(F.lit(0.0)).alias("monthly_average"),
        F.col("by_sex").cast("map<string,bigint>").alias("by_sex"),
        F.col("by_age").cast("map<string,bigint>").alias("by_age"),
        top.alias("top_regions"),
    )


def display_labels(visits: DataFrame, facilities: DataFrame, services: DataFrame) -> DataFrame:
    """Human-readable labels of each visit row, from the row and its facility and service.

    Missing dimension rows give null facility or service labels; the fact
    rows are never dropped (left joins).
    """
    fac = facilities.select(
        "facility_id",
        F.concat(F.col("facility_name"), F.lit(" (Nivel "), F.col("facility_level"), F.lit(")")).alias(
            "facility_label"
        ),
    )
    svc = services.select(
        "service_id",
        F.when(
            blank_to_null("service_category").isNull(), F.col("service_name")
        ).otherwise(
            F.concat(F.col("service_name"), F.lit(" ("), F.col("service_category"), F.lit(")"))
        ).alias("service_label"),
    )
    rows = lookup(visits, fac, "facility_id", "left")
    rows = lookup(rows, svc, "service_id", "left", fixed_size=True)
    location = F.concat_ws(", ", blank_to_null("district"), blank_to_null("province"), blank_to_null("region"))
    has_period = F.col("year").isNotNull() & F.col("month").isNotNull()
    return rows.select(
        "visit_id",
        F.when(has_period, F.format_string("%02d/%d", F.col("month"), F.col("year"))).alias("period_label"),
        F.concat_ws(", ", F.col("sex"), F.col("age_group")).alias("demographic_label"),
        blank_to_null(location).alias("location_label"),
        "facility_label",
        "service_label",
        F.concat(
            F.lit("Atención id: "), F.col("visit_id").cast("string"), F.lit(" en "),
            F.col("month").cast("string"), F.lit("/"), F.col("year").cast("string"),
        ).alias("record_label"),
    )


# A row loaded this many months or more after its period counts as late.
LATE_AFTER_MONTHS = 2


def late_loads(visits: DataFrame, late_after: int = LATE_AFTER_MONTHS) -> DataFrame:
    """Per stored (year, month): rows and visits, and how many arrived late.

    The lag of a row is the number of calendar months from its period to the
    month of its ``created_at``. Late rows make earlier months' totals move
    after they were first reported, which is why the streaming totals keep
    no watermark.
    """
    lag = (F.year("created_at") * 12 + F.month("created_at")) - (F.col("year") * 12 + F.col("month"))
    late = lag >= late_after
    return visits.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        total_visits(),
        F.count_if(late).cast("long").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("visit_count"))), F.lit(0)).cast("long").alias("late_visits"),
        F.max(lag).cast("int").alias("max_lag_months"),
    )


def facility_share(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each facility's total visits, its share of all visits and its rank.

    Facts are aggregated per facility first; the ranking window then runs
    over one row per facility (a dimension-sized set), and the grand total
    is a scalar subquery over the same per-facility rows. Facilities without
    a dimension row keep a null code and name.
    """
    per_facility = visits.groupBy("facility_id").agg(total_visits())
    grand = per_facility.select(F.sum("total_visits")).scalar()
    named = lookup(per_facility, facilities.select("facility_id", "facility_code", "facility_name"), "facility_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("total_visits"), F.asc("facility_id")))
    return named.select(
        "facility_id",
        "facility_code",
        "facility_name",
        "total_visits",
        F.when(grand != 0, F.col("total_visits") / grand).alias("share"),
        rank.cast("int").alias("rank"),
    )
