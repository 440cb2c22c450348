"""History in scoring, tests through time, regional forecasts, encoding of new lines, and models that follow their data."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carecount.operators import clean, features
from carecount.operators import models as md
from carecount.operators.encoders import RowEncoder, RowEncoderModel
from carecount.operators.forecast import forecast_regions
from carecount.operators.validate import validate_scenarios
from carecount.plans import modeling
from carecount.schemas import SERIES_KEY
from carecount.sources import store
from carecount.sources.tables import read_star, read_table

FEW_TREES = {"numTrees": 3, "maxDepth": 5}


def training_rows(spark, tables_dir):
    star = read_star(spark, tables_dir)
    return features.training_table(star.visits, star.plans, star.facilities, star.services)


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return training_rows(spark, small_dir).cache()


@pytest.fixture(scope="module")
def model(spark, small_dir, tmp_path_factory):
    star = read_star(spark, small_dir)
    feature_set = md.build_feature_set(star.visits, star.plans, star.facilities, star.services)
    fitted = md.fit_model("random_forest", feature_set, FEW_TREES)
    return md.SavedModel("random_forest", fitted.full(), {"metrics": {"rmse_test": 4.0}})


def plain_history(rows, scenario) -> tuple[float, float, float]:
    series = [
        r for r in rows
        if all(r[k] is not None and r[k] == scenario[k] for k in SERIES_KEY) and (r.year, r.month) < (scenario.year, scenario.month)
    ]
    counts = [r.visit_count for r in sorted(series, key=lambda r: (r.year, r.month, r.visit_id))]
    mean = lambda n: sum(known) / len(known) if (known := [c for c in counts[-n:] if c is not None]) else 0.0
    return float((counts or [0])[-1] or 0), mean(3), mean(6)


def test_later_years_do_not_change_earlier_results(spark, rows):
    path = store.work_dir(spark, "tests", uuid.uuid4().hex)
    known = rows.where("year between 2021 and 2023")
    before = md.backtest_by_year(known, f"{path}/a", params=FEW_TREES).orderBy("test_year").collect()
    changed = known.withColumn("visit_count", F.when(F.col("year") == 2023, F.col("visit_count") * 100 + 7).otherwise(F.col("visit_count")))
    after = md.backtest_by_year(changed, f"{path}/b", params=FEW_TREES).orderBy("test_year").collect()
    assert [r.test_year for r in before] == [2022, 2023] == [r.test_year for r in after]
    assert before[0] == after[0] and before[1].rmse != after[1].rmse
    counts = {r["year"]: (r["n"], r["mean"]) for r in known.groupBy("year").agg(F.count("visit_count").alias("n"), F.avg("visit_count").alias("mean")).collect()}
    assert (before[0].train_rows, before[0].test_rows) == (counts[2021][0], counts[2022][0])
    baseline = known.where("year = 2022").agg(F.sqrt(F.avg((F.col("visit_count") - counts[2021][1]) ** 2))).first()[0]
    assert before[0].baseline_rmse == pytest.approx(baseline) and before[0].mae <= before[0].rmse


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_year(spark, data_root, scale):
    visits = clean.clean_visits(read_table(spark, f"{data_root}/{scale}", "visits")).withColumn("m", F.expr("year * 12 + month - 1")).cache()
    latest = visits.agg(F.max("m")).first()[0]
    totals = defaultdict(float)
    for r in visits.groupBy("region", "m").agg(F.sum("visit_count").alias("n")).collect():
        totals[r.region, r.m] += r.n
    forecasts = forecast_regions(visits.where(F.col("m") <= latest - 12)).collect()
    regions = {r.region for r in forecasts}
    assert len(forecasts) == 12 * len(regions) and all(r.forecast >= 0 for r in forecasts)
    errors = repeated = 0.0
    for r in forecasts:
        m = r.year * 12 + r.month - 1
        assert latest - 12 < m <= latest
        errors += abs(r.forecast - totals[r.region, m])
        repeated += abs(totals[r.region, m - 12] - totals[r.region, m])
    assert errors < 0.95 * repeated


def test_forecasts_of_little_data(spark):
    # Two made-up regions: one with a single month, one with none in the last year.
    visits = spark.createDataFrame([("A", 2024, 3, 12.0), ("B", 2022, 12, 5.0)], "region string, year int, month int, visit_count double")
    rows = {(r.region, r.year, r.month): r.forecast for r in forecast_regions(visits).collect()}
    assert len(rows) == 24 and all(v is not None and v >= 0 and math.isfinite(v) for v in rows.values())
    single = [r.forecast for r in forecast_regions(visits.where("region = 'A'")).collect()]
    assert single == [1.0] * 12
    assert forecast_regions(visits.limit(0)).isEmpty()


def test_a_saved_row_encoder_encodes_new_rows(spark, tmp_path):
    fitted = RowEncoder(inputCols=["sex", "region"], numberCols=["year", "month"]).fit(
        spark.createDataFrame([("F", "é", 2020, 3), ("M", "b", 2020, 5), (None, "b", 2020, 4)], "sex string, region string, year int, month int")
    )
    path = f"{tmp_path}/encoder"
    fitted.write().overwrite().save(path)
    new = spark.createDataFrame([("M", "new", 2021, 4), (None, "b", 2020, 6)], "sex string, region string, year int, month int")
    spread = math.sqrt(2 / 3)
    found = [r.features for r in RowEncoderModel.load(path).transform(new).collect()]
    assert found == [[0, 1, 0, 0, 1, 0], [0, 0, 1, 0, 0, pytest.approx(2 / spread)]]


def test_new_lines_are_encoded_with_the_state_of_the_stored_visits(spark, odd_dir):
    stored = modeling.prepare_one_hot(spark, odd_dir)
    width = {len(r.features) for r in stored.select("features").collect()}
    lines = modeling.encode_new_lines(spark, odd_dir).collect()
    assert len({r.line_no for r in lines}) == len(lines) > 0
    assert {len(r.features) for r in lines} == width and len(width) == 1
    long = modeling.one_hot_encode(spark, odd_dir)
    ones = {r.visit_id: r.n for r in long.where("value = 1").groupBy("visit_id").agg(F.count("*").alias("n")).collect()}
    assert set(ones.values()) == {3} and len(ones) == stored.count()


def test_a_fingerprint_sees_every_change_but_no_order(spark, rows):
    mark = md.fingerprint(rows)
    assert md.fingerprint(rows.repartition(5, "month").select(*reversed(rows.columns))) == mark
    changed = F.when(F.col("visit_id") == rows.first().visit_id, F.lit("X"))
    for other in (rows.withColumn("district", changed), rows.union(rows.limit(1)), rows.where("visit_id % 1000 != 1")):
        assert md.fingerprint(other) != mark


def test_only_models_of_other_rows_are_fitted_again(spark, small_dir, monkeypatch):
    fitted = []
    monkeypatch.setattr(modeling, "models_dir", lambda *_: store.work_dir(spark, "tests", "models"))
    monkeypatch.setattr(modeling, "compare_models", lambda spark, tables_dir, types: fitted.append(types))
    monkeypatch.setattr(md, "is_current", lambda spark, folder, model_type, mark: model_type != "linear" and mark == md.fingerprint(training_rows(spark, small_dir)))
    modeling.saved_models(spark, small_dir)
    modeling.saved_models(spark, small_dir, ("poisson",))
    assert fitted == [("linear",)]


def test_corrections_refit_the_model_only_when_they_change_its_rows(spark, small_dir, monkeypatch):
    monkeypatch.setitem(md.DEFAULT_PARAMS, "random_forest", md.DEFAULT_PARAMS["random_forest"] | FEW_TREES)
    folder = store.work_dir(spark, "tests", "models", uuid.uuid4().hex)
    monkeypatch.setattr(modeling, "models_dir", lambda *_: folder)
    visits = read_table(spark, small_dir, "visits")
    same = modeling.refresh_model(spark, small_dir, visits.repartition(3, "month").withColumn("created_at", F.lit(None).cast("timestamp"))).collect()
    assert all(not r.refitted and r.prediction_before == r.prediction_after for r in same)
    moved = modeling.refresh_model(spark, small_dir, visits.withColumn("visit_count", F.col("visit_count") * 3)).collect()
    assert len(moved) == len(same) == read_table(spark, small_dir, "scenarios").count() and all(r.refitted for r in moved)
    assert all((r.prediction_before is None) == (r.prediction_after is None) for r in moved)
    assert sum(r.prediction_after or 0 for r in moved) > 2 * sum(r.prediction_before or 0 for r in moved) > 0
