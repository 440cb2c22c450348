"""Text column expressions shared by loading, cleaning, validation and search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense: tabs, no-break spaces and the other separators as well as the ASCII blank.
_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Without its list of characters, Spark's ``btrim`` only removes the ASCII blank, so
    a tab or a no-break space would survive it.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(_SPACE))


def cut(col: Column | str, width: int) -> Column:
    """Keep the first ``width`` characters (Unicode code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def parse_int(col: Column | str) -> Column:
    """Parse a text cell as a 32-bit integer.

    A cell is valid when, once stripped, it is an optional sign followed by
    ASCII digits and fits in 32 bits. Anything else (``NA``, ``2024.0``,
    ``1,250``, an empty cell) gives null instead of failing the job.
    """
    s = strip(col)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def normalize_sex(col: Column | str) -> Column:
    """Strip and upper-case a sex value, reading ``M`` and ``F`` as the long forms."""
    s = F.upper(strip(col))
    return F.when(s == "M", F.lit("MASCULINO")).when(s == "F", F.lit("FEMENINO")).otherwise(s)


def blank_to_null(col: Column | str) -> Column:
    """Null for a null or empty string, the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def error_list(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the fields whose rule is broken.

    ``checks`` pairs a field name with a boolean column that is true when the
    field breaks its rule; a null check counts as broken.
    """
    flagged = [F.when(F.coalesce(broken, F.lit(True)), F.lit(name)) for name, broken in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))
