"""CSV files kept as text, one row per file, split into extract lines.

The files come from many senders: columns in any order, some missing, some
extra, cells quoted or not, line breaks inside quoted cells. A quote opens a
quoted cell only at the cell's start, and only the matching quote ends it, so
records are found by the grammar of a cell and not by line breaks. The quantifiers
never give characters back, so the time to split a file grows with its length alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carecount.schemas import UNSPECIFIED
from carecount.sources.extract import CSV_HEADERS

_INSIDE = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE}"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]|\r(?!\n))*+"
_RECORD = rf"{_CELL}(?:,{_CELL})*+"

BYTE_ORDER_MARK = "\ufeff"

# What a column holds when the file's header does not name it; other columns are null then.
DEFAULTS = {
    "year": "2020",
    "month": "1",
    "visit_count": "1",
    "region": UNSPECIFIED,
    "sex": UNSPECIFIED,
    "age_group": UNSPECIFIED,
}


def _cells(record: Column) -> Column:
    """The cells of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({_CELL})"), F.lit(1))


def _value(cell: Column) -> Column:
    """The text of a cell without its quotes; null when it is empty."""
    inside = F.replace(F.regexp_extract(cell, f'^"({_INSIDE})"', 1), F.lit('""'), F.lit('"'))
    after = F.regexp_extract(cell, f"(?s)^{_QUOTED}(.*)$", 1)
    text = F.when(cell.rlike(f"^{_QUOTED}"), F.concat(inside, after)).otherwise(cell)
    return F.nullif(text, F.lit(""))


def csv_lines(files: DataFrame) -> DataFrame:
    """One extract line for each record of the files in ``files`` (``file_id, file_name, content``).

    ``record_no`` counts a file's records from 1, and ``line_no`` counts those of all
    files in order of ``file_id``. Every cell stays text as written. Records may be
    shorter or longer than the header. Files that are null or hold only a header give no lines.
    """
    content = F.regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    # Between records the pattern also matches nothing, as it does on empty lines.
    records = F.filter(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda r: r != "")
    split = files.select("file_id", "file_name", records.alias("records"))
    header = F.transform(_cells(F.get("records", F.lit(0))), _value)
    named = split.select("file_id", "file_name", header.alias("header"), "records").select(
        "file_id",
        "file_name",
        F.array(*[F.array_position("header", h).cast("int") for h in CSV_HEADERS.values()]).alias("places"),
        F.posexplode("records").alias("record_no", "record"),
    )
    # One file may hold a large share of all records: deal them out before their cells are read.
    dealt = named.where("record_no > 0").repartition("file_id", "record_no").withColumn("cells", _cells(F.col("record")))
    texts = []
    for i, name in enumerate(CSV_HEADERS):
        place = F.get("places", F.lit(i))
        default = F.lit(DEFAULTS.get(name)).cast("string")
        texts.append(F.when(place == 0, default).otherwise(_value(F.get("cells", place - 1))).alias(name))
    return dealt.select("file_id", "file_name", F.col("record_no").cast("long").alias("record_no"), *texts)


def numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no`` over all files, in order of ``file_id`` and ``record_no``.

    Only one row per file passes through the window without partitions.
    """
    sizes = lines.groupBy("file_id").agg(F.max("record_no").alias("records"))
    before = F.sum("records").over(Window.orderBy("file_id")) - F.col("records")
    return lines.join(sizes.select("file_id", before.alias("before")), "file_id").select(
        (F.col("before") + F.col("record_no")).alias("line_no"), *lines.columns
    )
