"""Rearrange documents so that a model learns to fill in their middles.

A text is cut before two of its units: runs of letters A-Z, or single other
characters. A Fenwick tree over blocks of fixed length keeps how many units and
code points each range of blocks holds. Halving steps down the tree lead from the
number of a unit to its block, and only that block is searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carecount.llm.shared import read_documents

#: Code points in a block.
BLOCK = 4096

#: What marks the prefix, the suffix and the middle of a rearranged text.
MARKS = ("<P>", "<S>", "<M>")


def _unit_starts(text: str, start: int) -> np.ndarray:
    """For each code point of the block that begins at ``start``, whether a unit begins there."""
    points = np.frombuffer(text[max(start - 1, 0) : start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = (points | 32) - np.uint32(97) < 26
    if start == 0:
        letters = np.append(False, letters)
    return ~(letters[1:] & letters[:-1])


class UnitTree:
    """Fenwick tree of the units and code points in the blocks of a text."""

    def __init__(self, text: str) -> None:
        self.text = text
        blocks = -(-len(text) // BLOCK)
        self.counts = [[0, 0] for _ in range(blocks + 1)]
        self.units = 0
        for i in range(1, blocks + 1):
            start = (i - 1) * BLOCK
            units = int(_unit_starts(text, start).sum())
            self.units += units
            node = self.counts[i]
            node[0] += units
            node[1] += min(BLOCK, len(text) - start)
            above = i + (i & -i)
            if above <= blocks:
                self.counts[above][0] += node[0]
                self.counts[above][1] += node[1]

    def cut(self, units: int) -> int:
        """Number of code points in the first ``units`` units."""
        if units >= self.units:
            return len(self.text)
        block, points, step = 0, 0, 1 << len(self.counts).bit_length()
        while step:
            if block + step < len(self.counts) and self.counts[block + step][0] <= units:
                block += step
                units -= self.counts[block][0]
                points += self.counts[block][1]
            step >>= 1
        return points + int(np.flatnonzero(_unit_starts(self.text, points))[units])


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pd.Series, draws: pd.Series, other_draws: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, draws, other_draws):
        tree = UnitTree(text)
        first, second = sorted((int(a) % (tree.units + 1), int(b) % (tree.units + 1)))
        rows.append((tree.units, tree.cut(first), tree.cut(second)))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(
    documents: DataFrame, seed: str = "1", plain: int = 10, suffix_first: int = 20, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """``documents`` with ``n, form, prefix_chars, middle_chars, output`` in place of columns of those names.

    ``n`` counts the units of the text. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle; ``suffix_first`` percent of the rearranged texts) or ``plain``: texts that are
    empty or hold a mark, and ``plain`` percent of the others, stay as they are and have null lengths. Null texts
    count as empty. Cuts and forms are drawn from a hash of ``seed`` and ``doc_id``, so repeated ids get the same
    draws, and rows without an id those of an empty id.
    """
    joined = "".join(marks)
    for mark in marks:
        if not mark or joined.count(mark) > 1 or joined.count(mark[0]) > sum(m.startswith(mark[0]) for m in marks):
            raise ValueError("marks must differ, and each must begin with a character that marks only begin with")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    drawn = documents.select(
        F.struct(*[c for c in documents.columns if c not in added]).alias("row"),
        text.alias("whole"),
        *[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)],
    )
    cut = drawn.select("*", _cuts("whole", "h1", "h2").alias("cut"))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.col("whole").contains(mark)
    form = F.when((F.col("whole") == "") | marked | (F.col("h3") % 100 >= 100 - plain), "plain")
    formed = cut.withColumn("form", form.when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("whole", F.lit(1), first), F.substring("whole", first + 1, second - first)
    suffix = F.substring("whole", second + 1, F.char_length("whole"))
    p, s, m = map(F.lit, marks)
    output = (
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(F.col("whole"))
    )
    moved = F.col("form") != "plain"
    return formed.select(
        "row.*",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output of that form from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = marks

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def infill_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each of the ``documents`` was rearranged, with checksums of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
