"""Training rows and features of the demand models.

The training table joins each fact to its plan, facility and service. The
series features (previous count and rolling means) follow the rows of a
demand series in (year, month, visit_id) order. A plain window partitioned by
the series key would put a whole series in one task, and the largest series
can hold a large share of all rows, so the window is split: rows are
partitioned by (series, year, month, visit-id chunk), a bucket that never
holds more than ``chunk`` rows; each bucket's first rows then take the rows
they need from the tails of the buckets before it, through a small table
with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecount.functions.age import age_category
from carecount.functions.calendar import month_start, peak_season, quarter, semester
from carecount.functions.hashing import HASH_RANGE, salted_hash, uniform_draw
from carecount.functions.text import blank_to_null
from carecount.operators.lookup import lookup
from carecount.schemas import SERIES_KEY

# Category used for a service with no category in the training rows.
GENERAL_CATEGORY = "GENERAL"

TRAINING_COLUMNS = (
    "visit_id",
    "year",
    "month",
    "region",
    "province",
    "district",
    "sex",
    "age_group",
    "facility_level",
    "service_category",
    "plan_name",
    "visit_count",
)

# The 14 model features, in model order.
FEATURES = (
    "year",
    "month",
    "quarter",
    "semester",
    "peak_season",
    "lag_1",
    "rolling_mean_3",
    "rolling_mean_6",
    "region_encoded",
    "service_category_encoded",
    "plan_name_encoded",
    "sex_encoded",
    "facility_level_encoded",
    "age_category_encoded",
)
CALENDAR = ("year", "month", "quarter", "semester", "peak_season")
# Training columns that no feature is made from.
UNUSED = ("province", "district")
HISTORY = ("lag_1", "rolling_mean_3", "rolling_mean_6")
TARGET_ENCODED = ("region", "service_category", "plan_name")
LABEL_ENCODED = ("sex", "facility_level", "age_category")

# Salts of the seeded draws: sample, split and cross-validation folds.
SAMPLE_SALT = "sample:42"
SPLIT_SALT = "split:42"
FOLD_SALT = "fold:42"

# Largest bucket of the series window: rows of one series, month and id chunk.
SERIES_CHUNK = 1 << 20


def training_table(visits: DataFrame, plans: DataFrame, facilities: DataFrame, services: DataFrame) -> DataFrame:
    """Facts with their facility level, service category and plan name.

    Inner joins: a fact without a dimension row drops out. A null or empty
    category becomes 'GENERAL'. Nothing is cleaned or sampled.
    """
    rows = lookup(visits, plans.select("plan_id", "plan_name"), "plan_id", fixed_size=True)
    rows = lookup(rows, facilities.select("facility_id", "facility_level"), "facility_id")
    rows = lookup(
        rows,
        services.select(
            "service_id",
            F.coalesce(blank_to_null("service_category"), F.lit(GENERAL_CATEGORY)).alias(
                "service_category"
            ),
        ),
        "service_id",
        fixed_size=True,
    )
    return rows.select(*TRAINING_COLUMNS)


def calendar_columns(df: DataFrame) -> DataFrame:
    """Add quarter, semester and peak season of the stored month."""
    return df.withColumns(
        {
            "quarter": quarter("month"),
            "semester": semester("month"),
            "peak_season": peak_season("month"),
        }
    )


def calendar_features(visits: DataFrame) -> DataFrame:
    return calendar_columns(visits).select(
        "visit_id", "quarter", "semester", "peak_season", month_start("year", "month").alias("month_start")
    )


def age_categories(visits: DataFrame) -> DataFrame:
    return visits.select("visit_id", age_category("age_group").alias("age_category"))


def mean_count(entries: Column) -> Column:
    """Mean of the non-null counts ``c`` in an array of structs, 0.0 when there are none."""
    counts = F.filter(F.transform(entries, lambda r: r["c"]), lambda c: c.isNotNull())
    total = F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + c.cast("double"))
    return F.when(F.size(counts) > 0, total / F.size(counts)).otherwise(F.lit(0.0))


def _mean_known(cols: list[str]) -> Column:
    """Mean of the non-null values of double columns, 0.0 when there are none."""
    known = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in reversed(cols)), F.lit(0.0))
    return F.when(known > 0, total / known).otherwise(F.lit(0.0))


def series_history(
    rows: DataFrame,
    key: tuple[str, ...] = SERIES_KEY,
    value: str = "visit_count",
    depth: int = 6,
    chunk: int = SERIES_CHUNK,
) -> DataFrame:
    """Add ``lag_1``, ``rolling_mean_3`` and ``rolling_mean_6`` to every row.

    Rows of a series are ordered by (year, month, visit_id). ``lag_1`` is the
    previous row's count (0.0 when there is none or it is null); the rolling
    means average the non-null counts among up to 3 or 6 previous rows (0.0
    when none). A row with a null key column is in no series and gets zeros.

    Plan: one shuffle of the rows by bucket (series, year, month,
    visit_id div chunk) for a bounded window; a one-row-per-bucket table
    carries each bucket's last ``depth`` counts to the buckets after it.
    The shuffle carries every column of ``rows``, so drop those that are not needed.
    """
    keyed_cond = F.lit(True)
    for k in key:
        keyed_cond = keyed_cond & F.col(k).isNotNull()
    zeros = {name: F.lit(0.0) for name in HISTORY}
    unkeyed = rows.where(~keyed_cond).withColumns(zeros)

    keyed = rows.where(keyed_cond).withColumn("_chunk", F.floor(F.col("visit_id") / chunk))
    bucket = [*key, "year", "month", "_chunk"]
    # The order names all columns, so that the rows and the last counts of each bucket are read from one shuffle.
    others = [c for c in rows.columns if c not in (*bucket, "visit_id")]
    in_bucket = Window.partitionBy(*bucket).orderBy("visit_id", *others)
    steps = range(1, depth + 1)
    local = keyed.withColumns(
        {
            "_pos": F.row_number().over(in_bucket),
            "_last": F.lead(F.lit(1)).over(in_bucket).isNull(),
            **{f"_back{i}": F.lag(value, i).over(in_bucket) for i in steps},
        }
    )

    # One row per bucket: its last `depth` counts, then the context each
    # bucket inherits from up to `depth` buckets before it in its series.
    # Both begin with the latest count.
    latest = F.array(value, *[f"_back{i}" for i in steps[:-1]])
    tails = local.where("_last").select(*bucket, F.slice(latest, 1, F.least("_pos", F.lit(depth))).alias("_tail"))
    before = Window.partitionBy(*key).orderBy("year", "month", "_chunk").rowsBetween(-depth, -1)
    contexts = tails.select(
        *bucket, F.slice(F.flatten(F.reverse(F.collect_list("_tail").over(before))), 1, depth).alias("_context")
    )

    # Counts that lie before a row's own bucket come from the context. Single columns instead of
    # an array for each row keep this in compiled code.
    joined = local.join(contexts, bucket, "left").withColumns(
        {
            f"_back{i}": F.when(F.col("_pos") > i, F.col(f"_back{i}")).otherwise(F.get("_context", F.lit(i) - F.col("_pos"))).cast("double")
            for i in steps
        }
    )
    keyed_out = joined.withColumns(
        {
            "lag_1": F.coalesce("_back1", F.lit(0.0)),
            "rolling_mean_3": _mean_known([f"_back{i}" for i in steps[:3]]),
            "rolling_mean_6": _mean_known([f"_back{i}" for i in steps[:6]]),
        }
    ).drop("_chunk", "_pos", "_last", "_context", *[f"_back{i}" for i in steps])
    return keyed_out.unionByName(unkeyed)


def series_gaps(rows: DataFrame, key: tuple[str, ...] = SERIES_KEY) -> DataFrame:
    """Months without rows between the first and the last month of each demand series.

    ``previous_period`` and ``next_period`` are the months with rows around the gap.
    Rows are reduced to the distinct months of their series before the window.
    """
    number = F.col("year").cast("long") * 12 + F.col("month") - 1
    known = rows.where(F.col("month").between(1, 12)).dropna(subset=list(key))
    months = known.select(*key, number.alias("previous")).distinct()
    following = F.lead("previous").over(Window.partitionBy(*key).orderBy("previous"))
    gaps = months.withColumn("next", following).where("next > previous + 1")
    period = lambda n: F.format_string("%d-%02d", F.floor(F.col(n) / 12), F.col(n) % 12 + 1)
    return gaps.withColumn("missing", F.explode(F.expr("sequence(previous + 1, next - 1)"))).select(
        *key,
        period("missing").alias("period"),
        period("previous").alias("previous_period"),
        period("next").alias("next_period"),
    )


def with_age_category(df: DataFrame) -> DataFrame:
    return df.withColumn("age_category", age_category("age_group"))


def split_column(id_col: str = "visit_id", test_size: float = 0.2, salt: str = SPLIT_SALT) -> Column:
    """'test' when the seeded draw of the row id is below ``test_size``, else 'train'."""
    return F.when(uniform_draw(salt, id_col) < F.lit(test_size), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(rows: DataFrame, test_size: float = 0.2) -> DataFrame:
    return rows.select("visit_id", split_column("visit_id", test_size).alias("split"))


def fold_column(id_col: str = "visit_id", folds: int = 5) -> Column:
    return (salted_hash(FOLD_SALT, id_col) % folds).cast("int")


#: Ranges of draws that are counted to find where a sample ends.
SAMPLE_RANGES = 2**16


def auto_sample_size(total: int) -> int | None:
    """Rows kept by the automatic sample: 800,000 above 2M, 500,000 above 1M, else all."""
    if total > 2_000_000:
        return 800_000
    if total > 1_000_000:
        return 500_000
    return None


def sample_rows(rows: DataFrame, n: int | None = None, auto: bool = True) -> DataFrame:
    """A seeded uniform sample: the ``n`` rows with the smallest draw of their id.

    With no ``n`` the size follows the table size (``auto_sample_size``).
    The draw is a hash of the id, so the result does not depend on
    partitioning or on the run. Counts of ``SAMPLE_RANGES`` equal ranges of
    draws tell which range holds the last row of the sample. The ranges before
    it are kept by a filter, and only that one is sorted (ties to the smaller id).
    """
    if n is None and not auto:
        return rows
    drawn = rows.withColumn("_draw", salted_hash(SAMPLE_SALT, "visit_id"))
    width = HASH_RANGE // SAMPLE_RANGES
    counts = drawn.groupBy(F.floor(F.col("_draw") / width).alias("range")).agg(F.count(F.lit(1)).alias("rows")).orderBy("range").collect()
    total = sum(row["rows"] for row in counts)
    if n is None:
        n = auto_sample_size(total)
    if n is None or n >= total:
        return rows
    before = 0
    for row in counts:
        if before + row["rows"] > n:
            break
        before += row["rows"]
    start = row["range"] * width
    last = drawn.where(F.col("_draw").between(start, start + width - 1)).orderBy("_draw", "visit_id").limit(n - before)
    return drawn.where(F.col("_draw") < start).union(last).drop("_draw")
