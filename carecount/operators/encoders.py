"""Fitted feature encoders of the demand models, as ``pyspark.ml`` stages.

Each estimator fits with one small aggregate, and its model keeps the fitted
maps or moments in JSON params, so a ``PipelineModel`` that contains it saves
and reloads the whole fitted state next to the regressor. Applying a map is
a broadcast join with a table of at most one row per category, so the rows
being encoded never move.

MLlib's own ``TargetEncoder``, ``StringIndexer`` and ``StandardScaler`` are
close but not equal: unseen values get the global mean or the index n, and
the scaler divides by the sample deviation. These stages give unseen values
a fixed code and use population moments.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecount.functions.age import age_category
from carecount.functions.calendar import peak_season, quarter, semester

# Text standing for a null category in the ordinal codes.
NULL_TEXT = "None"


# Largest fitted map broadcast with a hint; the entry count is known on the driver.
MAX_BROADCAST_ENTRIES = 1_000_000


def _map_join(df: DataFrame, key: F.Column, pairs: list, value_type: str, tag: str) -> DataFrame:
    """Left-join ``df`` to a (key, value) table built from ``pairs``.

    The table has one row per fitted category, so it is broadcast whenever
    its proven entry count is under the bound; the encoded rows never move.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(pairs, f"_k_{tag} string, _v_{tag} {value_type}")
    if len(pairs) <= MAX_BROADCAST_ENTRIES:
        table = F.broadcast(table)
    return df.join(table, key == F.col(f"_k_{tag}"), "left").drop(f"_k_{tag}")


class DemandCalendar(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds quarter, semester, peak season and the age category of a row."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "quarter": quarter("month"),
                "semester": semester("month"),
                "peak_season": peak_season("month"),
                "age_category": age_category("age_group"),
            }
        )


class _TargetMeanParams(HasInputCols, HasOutputCols):
    unseenValue = Param(
        Params._dummy(), "unseenValue", "code of a category not seen at fit time",
        typeConverter=TypeConverters.toFloat,
    )


class TargetMeanEncoder(Estimator, _TargetMeanParams, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace categories by the plain mean label of their rows.

    A null category, or one with no non-null label, takes the global mean;
    a category unseen at fit time takes ``unseenValue`` (0.0 by default).
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, labelCol="visit_count", unseenValue=0.0):
        super().__init__()
        self._setDefault(labelCol="visit_count", unseenValue=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TargetMeanEncoderModel":
        cols = self.getInputCols()
        label = F.col(self.getLabelCol())
        sets = df.groupingSets([[c] for c in cols] + [[]], *cols).agg(
            F.avg(label).alias("_mean"), *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)]
        )
        rows = sets.collect()
        # An empty table may have no overall row.
        overall = next((r["_mean"] for r in rows if all(r[f"_g{i}"] == 1 for i in range(len(cols)))), None)
        overall = float(overall) if overall is not None else 0.0
        means = {c: [] for c in cols}
        for r in rows:
            for i, c in enumerate(cols):
                if r[f"_g{i}"] == 0 and r[c] is not None:
                    m = r["_mean"]
                    means[c].append([str(r[c]), float(m) if m is not None else overall])
        for c in cols:
            means[c].sort()
        return TargetMeanEncoderModel(
            inputCols=cols,
            outputCols=self.getOutputCols(),
            means=json.dumps(means, ensure_ascii=False),
            globalMean=overall,
            unseenValue=self.getOrDefault(self.unseenValue),
        )


class TargetMeanEncoderModel(Model, _TargetMeanParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "JSON map of column to [value, mean] pairs", typeConverter=TypeConverters.toString)
    globalMean = Param(Params._dummy(), "globalMean", "mean label over all fitted rows", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means="{}", globalMean=0.0, unseenValue=0.0):
        super().__init__()
        self._setDefault(means="{}", globalMean=0.0, unseenValue=0.0)
        self._set(**self._input_kwargs)

    def category_means(self) -> dict:
        return json.loads(self.getOrDefault(self.means))

    def _transform(self, df: DataFrame) -> DataFrame:
        table = self.category_means()
        overall = F.lit(self.getOrDefault(self.globalMean))
        unseen = F.lit(self.getOrDefault(self.unseenValue))
        for i, (c, out) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            tag = f"te{i}"
            df = _map_join(df, F.col(c).cast("string"), table[c], "double", tag)
            value = F.when(F.col(c).isNull(), overall).otherwise(F.coalesce(F.col(f"_v_{tag}"), unseen))
            df = df.withColumn(out, value).drop(f"_v_{tag}")
        return df


class _OrdinalParams(HasInputCols, HasOutputCols):
    pass


class OrdinalEncoder(Estimator, _OrdinalParams, DefaultParamsReadable, DefaultParamsWritable):
    """Code each value by its zero-based rank among the column's sorted distinct values.

    Values are compared as text, a null being the text 'None'; sorting is by
    code point. A value unseen at fit time gets -1.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "OrdinalEncoderModel":
        cols = self.getInputCols()
        row = df.agg(
            *[
                F.array_sort(F.collect_set(F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)))).alias(c)
                for c in cols
            ]
        ).first()
        levels = {c: list(row[c]) if row is not None else [] for c in cols}
        return OrdinalEncoderModel(
            inputCols=cols, outputCols=self.getOutputCols(), levels=json.dumps(levels, ensure_ascii=False)
        )


class OrdinalEncoderModel(Model, _OrdinalParams, DefaultParamsReadable, DefaultParamsWritable):
    levels = Param(Params._dummy(), "levels", "JSON map of column to sorted distinct values", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, levels="{}"):
        super().__init__()
        self._setDefault(levels="{}")
        self._set(**self._input_kwargs)

    def column_levels(self) -> dict:
        return json.loads(self.getOrDefault(self.levels))

    def _transform(self, df: DataFrame) -> DataFrame:
        table = self.column_levels()
        for i, (c, out) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            tag = f"oe{i}"
            pairs = [[v, code] for code, v in enumerate(table[c])]
            key = F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))
            df = _map_join(df, key, pairs, "int", tag)
            df = df.withColumn(out, F.coalesce(F.col(f"_v_{tag}"), F.lit(-1))).drop(f"_v_{tag}")
        return df


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Standardise columns with their mean and population deviation.

    A constant column scales to 0.0 and is listed as constant, so a model
    can leave it out.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        row = df.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        moments = {
            c: [row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0] for i, c in enumerate(cols)
        }
        return PopulationScalerModel(
            inputCols=cols, outputCols=self.getOutputCols(), moments=json.dumps(moments)
        )


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    moments = Param(Params._dummy(), "moments", "JSON map of column to [mean, population sd]", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, moments="{}"):
        super().__init__()
        self._setDefault(moments="{}")
        self._set(**self._input_kwargs)

    def column_moments(self) -> dict:
        return json.loads(self.getOrDefault(self.moments))

    def varying_outputs(self) -> list[str]:
        """Output columns whose input was not constant at fit time."""
        m = self.column_moments()
        return [out for c, out in zip(self.getInputCols(), self.getOutputCols()) if m[c][1] > 0]

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.column_moments()
        exprs = {}
        for c, out in zip(self.getInputCols(), self.getOutputCols()):
            mean, sd = m[c]
            x = F.col(c).cast("double")
            exprs[out] = (x - F.lit(mean)) / F.lit(sd) if sd > 0 else F.when(x.isNotNull(), F.lit(0.0))
        return df.withColumns(exprs)


def _equals(col: str):
    """1.0 for an element of an array that ``col`` equals, else 0.0."""
    return lambda v: F.when(F.col(col) == v, 1.0).otherwise(0.0)


class _RowParams(HasInputCols, HasOutputCol):
    numberCols = Param(Params._dummy(), "numberCols", "columns to standardise", typeConverter=TypeConverters.toListString)


class RowEncoder(Estimator, _RowParams, DefaultParamsReadable, DefaultParamsWritable):
    """Encode a row as one array: indicators of its categories, then its standardised numbers.

    Each category column gives one indicator per distinct non-null value seen at
    fit time, in code-point order; numbers are standardised with their mean
    and population deviation.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, numberCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RowEncoderModel":
        categories, numbers = self.getInputCols(), self.getOrDefault(self.numberCols)
        row = df.agg(
            *[F.array_sort(F.collect_set(c)).alias(f"v{i}") for i, c in enumerate(categories)],
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numbers)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numbers)],
        ).first()
        state = {
            "values": {c: row[f"v{i}"] for i, c in enumerate(categories)},
            "moments": {c: [row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0] for i, c in enumerate(numbers)},
        }
        return RowEncoderModel(
            inputCols=categories, numberCols=numbers, outputCol=self.getOutputCol(), state=json.dumps(state, ensure_ascii=False)
        )


class RowEncoderModel(Model, _RowParams, DefaultParamsReadable, DefaultParamsWritable):
    """An unseen or null category has no indicator set; a number that was constant at fit time is only centred."""

    state = Param(Params._dummy(), "state", "JSON of values per category and moments per number", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, numberCols=None, outputCol="features", state="{}"):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        state = json.loads(self.getOrDefault(self.state))
        parts = []
        for c in self.getInputCols():
            values = F.array(*[F.lit(v) for v in state["values"][c]]).cast("array<string>")
            parts.append(F.transform(values, _equals(c)))
        moments = [(F.col(c).cast("double"), *state["moments"][c]) for c in self.getOrDefault(self.numberCols)]
        parts.append(F.array(*[(x - F.lit(mean)) / F.lit(deviation or 1.0) for x, mean, deviation in moments]))
        return df.withColumn(self.getOutputCol(), F.concat(*parts))
