"""Age-band expressions: life-stage categories and numeric band limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Life-stage category of each stored age band; any other text is 'ADULTOS'.
AGE_CATEGORIES = {
    "INFANCIA": ("00-04", "05-11"),
    "ADOLESCENCIA": ("12-17",),
    "ADULTOS": ("18-29", "30-59"),
    "ADULTOS_MAYORES": ("60+", "60-69", "70+"),
}
DEFAULT_AGE_CATEGORY = "ADULTOS"

# Upper age of an open band such as '60+'.
MAX_AGE = 120


def age_category(col: Column | str) -> Column:
    """Map an age band to its life stage; exact match on the stored text."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for category, bands in AGE_CATEGORIES.items():
        cond = c.isin(*bands)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(DEFAULT_AGE_CATEGORY))


def band_limits(col: Column | str) -> tuple[Column, Column]:
    """Lower and upper age of a band 'a-b' or 'a+'; null for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    closed = c.rlike(r"^[0-9]+-[0-9]+\z")
    open_ = c.rlike(r"^[0-9]+\+\z")
    lo = F.when(closed | open_, F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int"))
    hi = F.when(closed, F.regexp_extract(c, r"-([0-9]+)$", 1).try_cast("int")).when(open_, F.lit(MAX_AGE))
    return lo, hi
