"""Small exact cases on rows built here.

The seven fact rows, the dimensions and the boundary values are made up for
these tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from carecount.functions import text
from carecount.functions.hashing import salted_hash
from carecount.operators import clean, describe, features, search, validate
from carecount.operators.encoders import OrdinalEncoder, PopulationScaler, TargetMeanEncoder
from carecount.operators.models import split_metrics
from carecount.plans import reports
from carecount.schemas import (
    FACILITIES_SCHEMA,
    PLANS_SCHEMA,
    SCENARIOS_SCHEMA,
    SERVICES_SCHEMA,
    VISITS_SCHEMA,
)

T0 = datetime.datetime(2024, 1, 1)

# (visit_id, year, month, region, sex, age_group, visit_count, plan_id, facility_id, service_id)
SEVEN = [
    (1, 2024, 1, "LIMA", "FEMENINO", "18-29", 10, 1, 1, 1),
    (2, 2024, 1, "LIMA", "FEMENINO", "18-29", 20, 1, 2, 2),
    (3, 2024, 3, "LIMA", "FEMENINO", "18-29", 30, 1, 1, 1),
    (4, 2024, 4, "LIMA", "FEMENINO", "18-29", 40, 1, 1, 1),
    (5, 2025, 1, "LIMA", "FEMENINO", "18-29", 50, 1, 1, 1),
    (6, 2024, 4, "CUSCO", "MASCULINO", "60+", 5, 4, 3, 5),
    (7, 2024, 12, "JUNÍN", "MASCULINO", "00-04", 5, 2, 4, 12),
]


def visits_of(spark, rows):
    full = [(v, y, m, r, None, None, s, a, c, p, f, sv, T0) for v, y, m, r, s, a, c, p, f, sv in rows]
    return spark.createDataFrame(full, VISITS_SCHEMA)


@pytest.fixture(scope="module")
def visits(spark):
    return visits_of(spark, SEVEN)


@pytest.fixture(scope="module")
def plans(spark):
    names = ["SEGURO GRATUITO", "SEGURO PARA TODOS", "SEGURO MICROEMPRESA", "SEGURO INDEPENDIENTE", "SEGURO EMPRENDEDOR"]
    return spark.createDataFrame([(i + 1, n, None, T0) for i, n in enumerate(names)], PLANS_SCHEMA)


@pytest.fixture(scope="module")
def services(spark):
    rows = [
        (1, "MEDICINA GENERAL", "CONSULTA_EXTERNA"), (2, "PEDIATRIA", "CONSULTA_EXTERNA"),
        (5, "EMERGENCIA", "EMERGENCIA"), (12, "TELESALUD", None),
    ]
    return spark.createDataFrame([(*r, T0) for r in rows], SERVICES_SCHEMA)


@pytest.fixture(scope="module")
def facilities(spark):
    rows = [
        (1, "00000001", "HOSPITAL UNO", "III", "LIMA", None, None),
        (2, "00000002", "CENTRO DOS", "I", "LIMA", "LIMA", "COMAS"),
        (3, "00000003", "POSTA TRES", "II", "CUSCO", "CUSCO", ""),
        (4, "00000004", "HOSPITAL CUATRO", "I", "JUNÍN", None, "TARMA"),
    ]
    return spark.createDataFrame([(*r, T0) for r in rows], FACILITIES_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_totals_and_cost(visits):
    row = describe.visit_totals(visits).first()
    assert (row["rows"], row["total_visits"], row["months"], row["monthly_average"]) == (7, 160, 5, 32.0)
    cost = describe.estimated_cost(visits, by=()).first()
    assert cost["estimated_cost"] == 24000.0


def test_empty_totals(spark):
    row = describe.visit_totals(visits_of(spark, [])).first()
    assert (row["rows"], row["total_visits"], row["months"], row["monthly_average"]) == (0, 0, 0, 0.0)
    ov = describe.overview(visits_of(spark, [])).first()
    assert (ov["total_visits"], ov["monthly_average"], ov["by_sex"], ov["top_regions"]) == (0, 0.0, {}, [])


def test_demographics(visits):
    rows = {(r["dimension"], r["value"]): r["total_visits"] for r in describe.demographics(visits).collect()}
    assert rows == {
        ("sex", "FEMENINO"): 150, ("sex", "MASCULINO"): 10,
        ("age_group", "00-04"): 5, ("age_group", "18-29"): 150, ("age_group", "60+"): 5,
    }


def test_region_top_with_tie(visits):
    rows = [tuple(r) for r in describe.visits_by_region(visits).collect()]
    assert rows == [("LIMA", 150, 2), ("CUSCO", 5, 1), ("JUNÍN", 5, 1)]


def test_services(visits, services):
    rows = {r["service_name"]: (r["service_category"], r["total_visits"]) for r in describe.visits_by_service(visits, services).collect()}
    assert rows == {
        "MEDICINA GENERAL": ("CONSULTA_EXTERNA", 130), "PEDIATRIA": ("CONSULTA_EXTERNA", 20),
        "EMERGENCIA": ("EMERGENCIA", 5), "TELESALUD": ("Sin categoría", 5),
    }


def test_quarters(visits):
    rows = as_dict(describe.trend(visits, "trimestre"), "period", "total_visits")
    assert rows == {"2024-Q1": 60, "2024-Q2": 45, "2024-Q4": 5, "2025-Q1": 50}
    with pytest.raises(ValueError):
        describe.trend(visits, "semana")


def test_overview_record(visits):
    row = describe.overview(visits).first()
    assert row["total_visits"] == 160 and row["monthly_average"] == 32.0
    assert row["by_sex"] == {"FEMENINO": 150, "MASCULINO": 10}
    assert [tuple(r) for r in row["top_regions"]] == [("LIMA", 150), ("CUSCO", 5), ("JUNÍN", 5)]


def test_series_history_on_seven_rows(spark, visits, plans, facilities, services):
    rows = features.training_table(visits, plans, facilities, services)
    hist = {r["visit_id"]: (r["lag_1"], r["rolling_mean_3"], r["rolling_mean_6"]) for r in features.series_history(rows).collect()}
    assert [hist[i][0] for i in range(1, 8)] == [0, 10, 20, 30, 40, 0, 0]
    assert [hist[i][1] for i in range(1, 8)] == [0, 10, 15, 20, 30, 0, 0]
    assert [hist[i][2] for i in range(1, 8)] == [0, 10, 15, 20, 25, 0, 0]


def test_series_history_splits_hot_series(spark, visits, plans, facilities, services):
    rows = features.training_table(visits, plans, facilities, services)
    whole = sorted(tuple(r) for r in features.series_history(rows).collect())
    split = sorted(tuple(r) for r in features.series_history(rows, chunk=1).collect())
    assert whole == split


def test_encoders(visits):
    te = TargetMeanEncoder(inputCols=["region"], outputCols=["e"]).fit(visits)
    assert dict((k, v) for k, v in te.category_means()["region"]) == {"LIMA": 30.0, "CUSCO": 5.0, "JUNÍN": 5.0}
    unseen = visits.limit(1).withColumn("region", F.lit("AREQUIPA"))
    assert te.transform(unseen).first()["e"] == 0.0
    oe = OrdinalEncoder(inputCols=["sex"], outputCols=["c"]).fit(visits)
    assert as_dict(oe.transform(visits), "sex", "c") == {"FEMENINO": 0, "MASCULINO": 1}
    assert oe.transform(visits.limit(1).withColumn("sex", F.lit("X"))).first()["c"] == -1


def test_search_page(visits, plans, facilities, services):
    found = search.search_visits(visits, plans, facilities, services, region_term="lim")
    page = search.paginate(found, skip=2, limit=2).collect()
    assert [r["visit_id"] for r in page] == [3, 4]
    r = page[0]
    assert (r["total"], r["page"], r["pages"], r["has_next"], r["has_previous"]) == (5, 2, 3, True, True)


def test_filters(visits):
    assert search.filter_age(visits, 0, 4).count() == 1
    assert search.filter_period(visits, datetime.date(2024, 3, 31), datetime.date(2024, 4, 1)).count() == 3
    with pytest.raises(ValueError):
        search.filter_period(visits, datetime.date(2025, 1, 1), datetime.date(2024, 1, 1))
    with pytest.raises(ValueError):
        search.filter_age(visits, 30, 20)


def test_sex_normalisation(spark):
    rows = [(i, 2024, 1, "LIMA", s, "18-29", 1, 1, 1, 1) for i, s in enumerate([" f ", "Masculino", "X", None], 1)]
    got = as_dict(clean.normalize_sex(visits_of(spark, rows)), "visit_id", "sex")
    assert got == {1: "FEMENINO", 2: "MASCULINO"}


def test_mode_tie_goes_to_smallest(spark):
    rows = [(i, 2024, 1, r, "FEMENINO", "18-29", 1, 1, 1, 1) for i, r in enumerate(["B", "A", "B", "A", None], 1)]
    assert as_dict(clean.impute_mode(visits_of(spark, rows)), "visit_id", "region")[5] == "A"


def test_clean_median_uses_non_positive_counts(spark):
    counts = [-4, 0, 3, 10, None]
    rows = [(i, 2024, 1, "LIMA", "F", "18-29", c, 1, 1, 1) for i, c in enumerate(counts, 1)]
    got = sorted(r["visit_count"] for r in clean.clean_visits(visits_of(spark, rows)).collect())
    assert got == [1.5, 3.0, 10.0]


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    z = sorted(r["z"] for r in PopulationScaler(inputCols=["x"], outputCols=["z"]).fit(df).transform(df).collect())
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_metrics_boundary(spark):
    df = spark.createDataFrame([("test", 1.0, 1.0), ("test", 2.0, 2.0), ("test", 3.0, 5.0)], "split string, label double, prediction double")
    r = split_metrics(df).first()
    assert (r["r2"], r["rmse"], r["mae"]) == pytest.approx((-1.0, 1.154701, 0.666667), abs=1e-6)


def test_scenario_validation(spark):
    rows = [
        (1, 2027, 5, "LIMA", "18-29", " f ", None, None, "SEGURO GRATUITO", None, None, None),
        (2, 2031, 13, "LI", None, "X", "iv", "CIRUGIA", None, None, None, None),
    ]
    got = {r["scenario_id"]: r for r in validate.validate_scenarios(spark.createDataFrame(rows, SCENARIOS_SCHEMA)).collect()}
    ok = got[1]
    assert ok["valid"] and ok["sex"] == "FEMENINO" and ok["facility_level"] == "I" and ok["service_category"] == "GENERAL"
    bad = got[2]
    assert not bad["valid"]
    assert bad["errors"] == ["age_group", "facility_level", "month", "plan_name", "region", "sex", "year"]


def test_a_final_line_break_is_no_part_of_a_code_or_band(spark):
    from carecount.functions.age import band_limits

    row = spark.createDataFrame([("18-29\n", "60+\n")], "a string, b string").select(
        band_limits("a")[0].alias("closed"), band_limits("b")[0].alias("open")
    ).first()
    assert row["closed"] is None and row["open"] is None


def test_fit_layout_does_not_depend_on_the_input_splits(spark):
    from carecount.sources import store

    def layout(splits):
        table = spark.range(5000).withColumnRenamed("id", "visit_id").repartition(splits)
        path = store.work_dir(spark, "layout", str(splits))
        return store.materialized(table, path).rdd.glom().map(lambda rows: [r["visit_id"] for r in rows]).collect()

    assert layout(1) == layout(7)


def test_fit_partitions_grow_slower_than_the_rows():
    from carecount.sources import store

    assert [store.fit_partitions(n) for n in (0, 480_000, 4_800_000, 48_000_000, 288_000_000)] == [8, 10, 24, 24, 144]


def test_sample_keeps_the_smallest_draws(spark):
    rows = spark.range(1000).selectExpr("id DIV 10 AS visit_id")
    draws = rows.select(salted_hash(features.SAMPLE_SALT, "visit_id").alias("draw"), "visit_id").collect()
    for n in (0, 10, 15, 999):
        found = features.sample_rows(rows, n).collect()
        assert sorted(r.visit_id for r in found) == sorted(i for _, i in sorted(map(tuple, draws))[:n])


def test_partial_rows_may_leave_fields_out(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "no such plan", None)], "plan_id int, plan_name string, plan_description string")
    assert as_dict(validate.validate_plans(rows, partial=True), "plan_id", "valid") == {1: True, 2: False}
    assert as_dict(validate.validate_plans(rows), "plan_id", "valid") == {1: False, 2: False}


def test_reports_take_a_date_range(spark, small_dir):
    months = {r.period: r.total_visits for r in reports.trend_monthly(spark, small_dir).collect()}
    first, last = min(months), max(months)
    start = datetime.date(int(last[:4]), int(last[5:7]), 1)
    assert {r.period for r in reports.trend_monthly(spark, small_dir, start=start).collect()} == {last}
    until = reports.visit_totals(spark, small_dir, end=datetime.date(int(first[:4]), int(first[5:7]), 1)).first()
    assert until.total_visits == months[first]


def test_series_history_reads_its_window_once_for_all_rows(spark):
    rows = spark.range(20).selectExpr("id AS visit_id", "2024 AS year", "1 AS month", "'a' AS series", "id AS visit_count")
    found = features.series_history(rows, key=("series",), chunk=8)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The window over the rows stands once for the rows and once for the last counts of each bucket.
    assert plan.count("row_number()") == 2
    assert {r.visit_id: r.lag_1 for r in found.collect()} == {i: float(max(i - 1, 0)) for i in range(20)}


def test_series_history_keeps_no_array_for_each_row(spark):
    """Lists of earlier counts for every row took most of the time of the feature table."""
    counts = [3, None, 5, 7, None, 11, 13, 17]
    rows = spark.createDataFrame([(i, 2024, 1, "a", n) for i, n in enumerate(counts)], "visit_id long, year int, month int, series string, visit_count int")
    found = features.series_history(rows, key=("series",), chunk=3)
    # Only the last counts of whole buckets are collected.
    assert found._jdf.queryExecution().analyzed().toString().count("collect_list(") == 1
    mean = lambda known: sum(known) / len(known) if known else 0.0
    for r in found.collect():
        before = [[n for n in counts[max(0, r.visit_id - k) : r.visit_id] if n is not None] for k in (1, 3, 6)]
        assert [r.lag_1, r.rolling_mean_3, r.rolling_mean_6] == [mean(b) for b in before]


def test_series_history_shuffles_the_rows_once(spark):
    """The last counts of each bucket need fewer columns, and were read from a second shuffle of all rows."""
    rows = spark.range(20).selectExpr("id AS visit_id", "2024 AS year", "1 AS month", "'a' AS series", "CAST(id AS string) AS level", "id AS visit_count")
    found = features.series_history(rows, key=("series",), chunk=8)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 1


def test_edges_are_stripped_without_a_search_of_the_whole_text(spark):
    """A pattern for trailing space was tried at every character of every cell."""
    spaces = [chr(i) for i in range(1, 0x10000) if chr(i).isspace()]
    rows = spark.createDataFrame([(f"{c}\u00a0a{c}b{c} ",) for c in [*spaces, "\u200b", "\ufeff", "ñ"]], "cell string")
    found = rows.select("cell", text.strip("cell").alias("stripped"))
    assert all(r.stripped == r.cell.strip() for r in found.collect())
    assert "regexp" not in found._jdf.queryExecution().analyzed().toString()
