"""Cleaning of stored visit rows before modelling.

Each step is a DataFrame-to-DataFrame function, and ``clean_visits`` chains
them in a fixed order. The fills use whole-table statistics (modes and a
median); they are computed as scalar subqueries, so the statistics are one
small aggregate and every row is filled in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecount.functions.text import normalize_sex as _norm_sex
from carecount.functions.text import strip
from carecount.schemas import FACT_YEARS, SEXES, VISIT_COLUMNS, VISIT_DATA_COLUMNS

# Fill used when a column has no value at all to take the mode of.
UNKNOWN = "DESCONOCIDO"

GEOGRAPHY = ("region", "province", "district")
MODE_COLUMNS = ("sex", "age_group", "region", "province", "district")


def drop_duplicate_rows(visits: DataFrame) -> DataFrame:
    """Keep one row per group of rows equal on every data column.

    The kept row is the one with the smallest ``visit_id``, with its own
    ``created_at``. Null equals null. Both aggregates have fixed-width
    buffers, so the grouping is a partial hash aggregate in every task and
    repeated rows collapse before the shuffle.
    """
    kept = visits.groupBy(*VISIT_DATA_COLUMNS).agg(
        F.min("visit_id").alias("visit_id"),
        F.min_by("created_at", "visit_id").alias("created_at"),
    )
    return kept.select(*VISIT_COLUMNS)


def keep_valid_ranges(visits: DataFrame, years: tuple[int, int] = FACT_YEARS) -> DataFrame:
    """Rows with year in range, month 1 to 12 and a positive count; nulls drop."""
    return visits.where(
        F.col("year").between(*years)
        & F.col("month").between(1, 12)
        & (F.col("visit_count") > 0)
    )


def keep_valid_periods(visits: DataFrame, years: tuple[int, int] = FACT_YEARS) -> DataFrame:
    return visits.where(F.col("year").between(*years) & F.col("month").between(1, 12))


def normalize_sex(visits: DataFrame) -> DataFrame:
    """Rows whose sex normalises to one of the two long forms, with that form."""
    normed = visits.withColumn("sex", _norm_sex("sex"))
    return normed.where(F.col("sex").isin(*SEXES))


def normalize_geography(visits: DataFrame) -> DataFrame:
    """Strip and upper-case region, province and district; accents stay."""
    return visits.withColumns({c: F.upper(strip(c)) for c in GEOGRAPHY})


def impute_mode(visits: DataFrame, columns: tuple[str, ...] = MODE_COLUMNS) -> DataFrame:
    """Fill nulls with each column's most frequent value over the whole table.

    Ties go to the smallest value; a column with no value fills with
    'DESCONOCIDO'. The modes come from one aggregate whose per-task state is
    a value-to-count map, bounded by the column's distinct values.
    """
    modes = visits.agg(
        F.struct(*[F.mode(c, True).alias(c) for c in columns]).alias("m")
    ).scalar()
    return visits.withColumns(
        {c: F.coalesce(F.col(c), modes[c], F.lit(UNKNOWN)) for c in columns}
    )


def impute_median(visits: DataFrame) -> DataFrame:
    """Fill null counts with the exact median of the known counts; counts become double.

    The exact percentile aggregates a value-to-frequency map, so its state is
    bounded by the number of distinct counts, not by the number of rows.
    """
    median = visits.select(F.median("visit_count")).scalar()
    return visits.withColumn(
        "visit_count", F.coalesce(F.col("visit_count").cast("double"), median)
    )


def clean_visits(visits: DataFrame) -> DataFrame:
    """The whole cleaning sequence, in order.

    Repeats, valid periods, sex, geography, mode fills, median fill, then
    positive counts. Rows that differ only in case before the geography step
    both survive, and non-positive counts still take part in the median.
    """
    rows = drop_duplicate_rows(visits)
    rows = keep_valid_periods(rows)
    rows = normalize_sex(rows)
    rows = normalize_geography(rows)
    rows = impute_mode(rows, ("age_group", "region", "province", "district"))
    rows = impute_median(rows)
    return rows.where(F.col("visit_count") > 0).select(*VISIT_COLUMNS)
