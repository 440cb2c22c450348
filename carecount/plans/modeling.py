"""Feature, training and scoring jobs of the demand models.

Trained models are kept under the shared work folder of the tables they were
trained on, with a fingerprint of their training rows. Scoring jobs use a saved
model as long as the training rows are the same, and fit it again otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from carecount.operators import clean
from carecount.operators import features as fe
from carecount.operators import models as md
from carecount.operators import scoring as sc
from carecount.operators.encoders import OrdinalEncoder, PopulationScaler, RowEncoder, RowEncoderModel, TargetMeanEncoder
from carecount.operators.forecast import forecast_regions as _forecast
from carecount.plans import corrections, loading
from carecount.schemas import FACT_YEARS, MODEL_TYPES
from carecount.sources import store
from carecount.sources.tables import read_star, read_table


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return fe.training_table(star.visits, star.plans, star.facilities, star.services)


def _feature_set(spark: SparkSession, tables_dir: str) -> md.FeatureSet:
    star = read_star(spark, tables_dir)
    return md.build_feature_set(star.visits, star.plans, star.facilities, star.services)


def _fit_ready(spark: SparkSession, tables_dir: str, purpose: str) -> md.FeatureSet:
    """The feature set with its table materialised in the shared checkpoint folder.

    Model fits pass over the table many times; reading checkpoint files keeps
    each pass from replaying the series windows and dimension joins.
    """
    features = _feature_set(spark, tables_dir)
    table = store.materialized(features.table, store.work_dir(spark, tables_dir, "features", purpose))
    return md.FeatureSet(table.persist(StorageLevel.MEMORY_AND_DISK), features.stages)


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    return store.work_dir(spark, tables_dir, "models")


# Features


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _training_rows(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.calendar_features(read_table(spark, tables_dir, "visits"))


def age_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.age_categories(read_table(spark, tables_dir, "visits"))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.series_history(_training_rows(spark, tables_dir).drop(*fe.UNUSED, "facility_level"))


def lag_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select("visit_id", "lag_1")


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir).select(
        "visit_id", "rolling_mean_3", "rolling_mean_6"
    )


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.series_gaps(_training_rows(spark, tables_dir))


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _training_rows(spark, tables_dir)
    outs = [md.encoded_name(c) for c in fe.TARGET_ENCODED]
    model = TargetMeanEncoder(inputCols=list(fe.TARGET_ENCODED), outputCols=outs).fit(rows)
    return model.transform(rows).select("visit_id", *outs)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = fe.with_age_category(_training_rows(spark, tables_dir))
    outs = [md.encoded_name(c) for c in fe.LABEL_ENCODED]
    model = OrdinalEncoder(inputCols=list(fe.LABEL_ENCODED), outputCols=outs).fit(rows)
    return model.transform(rows).select("visit_id", *outs)


#: Columns that are one-hot encoded.
ENCODED_CATEGORIES = ("sex", "region", "age_category")


def _fitted_values(rows: DataFrame, cols: tuple[str, ...]) -> dict:
    """Sorted distinct non-null values of each column, fitted in one aggregate.

    The value sets are category lists (bounded by the dimensions), returned
    as array literals for the per-row expansion.
    """
    fitted = rows.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: F.array(*[F.lit(v) for v in fitted[c]]).cast("array<string>") for c in cols}


def _indicator(col: str, value_type: str):
    """A lambda for ``transform`` giving 1 when ``col`` equals the element, else 0."""
    return lambda v: F.coalesce((F.col(col) == v).cast(value_type), F.lit(0).cast(value_type))


def _labelled(col: str):
    return lambda v: F.struct(
        F.concat(F.lit(f"{col}_"), v).alias("feature"), _indicator(col, "int")(v).alias("value")
    )


def _one_hot_long(rows: DataFrame, values: dict) -> DataFrame:
    """One (visit_id, feature, value) row per input row and fitted value.

    Each row expands over its columns' fitted-value arrays (dimension-sized),
    so the work is rows times categories and nothing is joined or shuffled.
    """
    parts = [F.transform(values[c], _labelled(c)) for c in values]
    return rows.select("visit_id", F.inline(F.concat(*parts)))


def _encoded_columns(rows: DataFrame) -> DataFrame:
    return fe.calendar_columns(fe.with_age_category(rows))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned visits with their calendar and age columns, written once for the fit and the encoding."""
    rows = _encoded_columns(clean.clean_visits(read_table(spark, tables_dir, "visits")))
    return store.written(rows, store.new_dir(spark, tables_dir, "cleaned"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _cleaned(spark, tables_dir)
    return _one_hot_long(rows, _fitted_values(rows, ENCODED_CATEGORIES))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = fe.calendar_columns(_training_rows(spark, tables_dir))
    outs = [f"{c}_z" for c in fe.CALENDAR]
    model = PopulationScaler(inputCols=list(fe.CALENDAR), outputCols=outs).fit(rows)
    return model.transform(rows).select("visit_id", *outs)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.feature_array(_feature_set(spark, tables_dir).table)


def sample_rows(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return fe.sample_rows(_training_rows(spark, tables_dir), n)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.split_train_test(_training_rows(spark, tables_dir))


def _fit_row_encoder(rows: DataFrame, test_size: float = 0.2) -> RowEncoderModel:
    """Encoder of cleaned rows, fitted on the train split only."""
    train = rows.where(fe.split_column("visit_id", test_size) == "train")
    return RowEncoder(inputCols=list(ENCODED_CATEGORIES), numberCols=list(fe.CALENDAR)).fit(train)


def prepare_one_hot(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """The second feature set: cleaned rows, one-hot codes and calendar scaling.

    Categories and scaling moments are fitted on the train split only; the
    features are the one-hot codes of sex, region and age category followed
    by the five standardised calendar columns.
    """
    rows = _cleaned(spark, tables_dir)
    encoded = _fit_row_encoder(rows, test_size).transform(rows)
    return encoded.select(
        "visit_id", fe.split_column("visit_id", test_size).alias("split"), "features", F.col("visit_count").alias("label")
    )


def encode_new_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the extract's lines, from the encoder that was fitted on the stored visits and saved.

    The lines are cleaned like stored visits, with ``line_no`` as their id.
    """
    path = store.work_dir(spark, tables_dir, "models", "row_encoder")
    _fit_row_encoder(_cleaned(spark, tables_dir)).write().overwrite().save(path)
    lines = loading.resolve_keys(spark, tables_dir).withColumnRenamed("line_no", "visit_id")
    cleaned = clean.clean_visits(lines.withColumn("created_at", F.lit(None).cast("timestamp")))
    encoded = RowEncoderModel.load(path).transform(_encoded_columns(cleaned))
    return encoded.select(F.col("visit_id").alias("line_no"), "features")


# Training


def _train(spark: SparkSession, tables_dir: str, model_type: str) -> DataFrame:
    features = _fit_ready(spark, tables_dir, model_type)
    model = md.fit_model(model_type, features)
    return md.predictions(model, features.table).select("visit_id", "split", "prediction")


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train(spark, tables_dir, "linear")


def train_poisson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train(spark, tables_dir, "poisson")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train(spark, tables_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _train(spark, tables_dir, "gradient_boosting")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    label = F.col("visit_count").cast("double").alias("label")
    return md.baseline_metrics(_training_rows(spark, tables_dir).select(label, fe.split_column().alias("split")))


def backtest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the default model on each year, fitted on the years before it."""
    rows = _training_rows(spark, tables_dir).where(F.col("year").between(*FACT_YEARS))
    return md.backtest_by_year(rows, store.work_dir(spark, tables_dir, "features", "backtest"))


def poisson_fit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = md.fit_model("poisson", _fit_ready(spark, tables_dir, "poisson_fit_stats"))
    stats = md.poisson_fit_stats(model)
    return spark.createDataFrame(
        [(stats["rows"], stats["aic"], stats["pseudo_r2"])], "rows bigint, aic double, pseudo_r2 double"
    )


def cross_validate(spark: SparkSession, tables_dir: str, max_rows: int | None = None) -> DataFrame:
    return md.cross_validate(_fit_ready(spark, tables_dir, "cross_validate"), 5, max_rows)


def compare_models(spark: SparkSession, tables_dir: str, model_types: tuple[str, ...] = MODEL_TYPES) -> DataFrame:
    trained_on = md.fingerprint(_training_rows(spark, tables_dir))
    features = _feature_set(spark, tables_dir)
    return md.compare_models(spark, features, models_dir(spark, tables_dir), model_types=model_types, trained_on=trained_on)


def saved_models(spark: SparkSession, tables_dir: str, model_types: tuple[str, ...] = MODEL_TYPES) -> str:
    """Folder of the saved models of these tables; those not fitted on the present training rows are fitted first."""
    folder = models_dir(spark, tables_dir)
    trained_on = md.fingerprint(_training_rows(spark, tables_dir))
    stale = tuple(t for t in model_types if not md.is_current(spark, folder, t, trained_on))
    if stale:
        compare_models(spark, tables_dir, stale)
    return folder


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.model_catalog(spark, saved_models(spark, tables_dir))


def persist_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload each model type; score valid scenarios with both copies."""
    shared = _fit_ready(spark, tables_dir, "persist_model")
    table = shared.table
    folder = store.work_dir(spark, tables_dir, "persisted_models")
    scenarios = read_table(spark, tables_dir, "scenarios")
    parts = []
    for model_type in MODEL_TYPES:
        fitted = md.fit_model(model_type, shared)
        metrics = md.metrics_record(md.split_metrics(md.predictions(fitted, table)))
        md.save_model(spark, fitted, folder, metrics)
        before = md.SavedModel(model_type, fitted.full(), {"metrics": metrics})
        after = md.load_model(spark, folder, model_type)
        b = sc.score_scenarios(before, scenarios).select("scenario_id", F.col("prediction").alias("prediction_before"))
        a = sc.score_scenarios(after, scenarios).select("scenario_id", F.col("prediction").alias("prediction_after"))
        parts.append(b.join(a, "scenario_id").select(F.lit(model_type).alias("model_type"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _model(spark: SparkSession, tables_dir: str, model_type: str) -> md.SavedModel:
    return md.load_model(spark, saved_models(spark, tables_dir, (model_type,)), model_type)


def score_scenarios(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    return sc.score_scenarios(_model(spark, tables_dir, model_type), read_table(spark, tables_dir, "scenarios"))


def score_batch(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    """Score the whole scenario table, write the scored rows and return them."""
    scored = sc.score_batch(_model(spark, tables_dir, model_type), read_table(spark, tables_dir, "scenarios"))
    path = store.work_dir(spark, tables_dir, "scored", model_type)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_with_history(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    """Score the scenario table with history from the visits, write the scored rows and return them."""
    scenarios = read_table(spark, tables_dir, "scenarios")
    scored = sc.score_with_history(_model(spark, tables_dir, model_type), scenarios, _training_rows(spark, tables_dir))
    path = store.work_dir(spark, tables_dir, "scored_with_history", model_type)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits expected in every region in each of the next twelve months."""
    return _forecast(clean.clean_visits(read_table(spark, tables_dir, "visits")))


def batch_summary(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    return sc.batch_summary(
        sc.score_batch(_model(spark, tables_dir, model_type), read_table(spark, tables_dir, "scenarios"))
    )


def project_demand_months(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    return sc.project_months(_model(spark, tables_dir, model_type), read_table(spark, tables_dir, "scenarios"))


def project_demand_regions(spark: SparkSession, tables_dir: str, model_type: str = md.DEFAULT_MODEL) -> DataFrame:
    return sc.project_regions(
        _model(spark, tables_dir, model_type),
        read_table(spark, tables_dir, "scenarios"),
        _training_rows(spark, tables_dir).select("region"),
    )


def recommended_model(spark: SparkSession, folder: str) -> str:
    return (
        md.model_catalog(spark, folder).where(F.col("recommended")).select("model_type").first()["model_type"]
    )


def retrain_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain every model, pick the recommended one and score the whole scenario table."""
    compare_models(spark, tables_dir)
    folder = models_dir(spark, tables_dir)
    chosen = recommended_model(spark, folder)
    scored = sc.score_batch(md.load_model(spark, folder, chosen), read_table(spark, tables_dir, "scenarios"))
    path = store.work_dir(spark, tables_dir, "scored", "recommended")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_model(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """How each scenario's prediction moves once the stored visits are corrected.

    ``visits`` are the corrected visits, by default those after the accepted
    ``visit_updates``, which are written. The default model is fitted again, and saved
    beside the first one, only when its training rows have changed.
    """
    scenarios, star = read_table(spark, tables_dir, "scenarios"), read_star(spark, tables_dir)
    before = after = _model(spark, tables_dir, md.DEFAULT_MODEL)
    if visits is None:
        visits = corrections.apply_visit_updates(spark, tables_dir).drop("updates")
    trained_on = md.fingerprint(fe.training_table(visits, star.plans, star.facilities, star.services))
    refitted = trained_on != before.meta["trained_on"]
    if refitted:
        folder = store.work_dir(spark, tables_dir, "refreshed_models")
        if not md.is_current(spark, folder, md.DEFAULT_MODEL, trained_on):
            features = md.build_feature_set(visits, star.plans, star.facilities, star.services)
            md.compare_models(spark, features, folder, model_types=(md.DEFAULT_MODEL,), trained_on=trained_on)
        after = md.load_model(spark, folder, md.DEFAULT_MODEL)
    scored = [
        sc.score_batch(model, scenarios).select("scenario_id", F.col("prediction").alias(f"prediction_{when}"))
        for model, when in ((before, "before"), (after, "after"))
    ]
    return scored[0].join(scored[1], "scenario_id").select(
        "scenario_id", F.lit(refitted).alias("refitted"), "prediction_before", "prediction_after"
    )
