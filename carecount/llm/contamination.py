"""Find benchmark items in documents, with up to a given share of edits.

An item that stands in a text with at most k edits, cut into k + 1 pieces, has
at least one piece without any edit. All pieces are searched for in one pass
over a text, and each hit is confirmed by the edit distance between the item and
the text around the hit, computed for a whole item at once in the bits of an
integer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecount.llm.shared import read_documents

#: Characters of an item for each edit allowed.
CHARS_PER_EDIT = 20
#: Items with fewer characters must stand in a text as whole words and without an edit.
SHORT = 30
#: Items searched for in one pass over the documents; more items take more passes.
BLOCK = 20_000

NOT_A_WORD = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between them."""
    return NOT_A_WORD.sub(" ", (text or "").lower()).strip()


def allowed_edits(item: str) -> int:
    return 0 if len(item) < SHORT else len(item) // CHARS_PER_EDIT


def edit_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``."""
    if item in text:
        return 0
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, least = every, 0, len(item), len(item)
    for char in text:
        equal = where.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(horizontal | up)), up & horizontal
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(vertical | rise)), rise & vertical
        least = min(least, edits)
    return least


class PieceSearch:
    """Searches texts for a block of items; each worker builds the search tree once."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = items
        self.tree = None

    def __reduce__(self):
        return PieceSearch, (self.items,)

    def _build(self) -> None:
        pieces = defaultdict(list)
        for number, (_, item) in enumerate(self.items):
            if len(item) < SHORT:
                pieces[f" {item} "].append((number, len(item) + 1))
                continue
            count = allowed_edits(item) + 1
            ends = [len(item) * i // count for i in range(count + 1)]
            for start, end in zip(ends, ends[1:], strict=False):
                pieces[item[start:end]].append((number, end))
        self.tree = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.tree.add_word(piece, places)
        self.tree.make_automaton()

    def matches(self, text: str | None) -> Iterator[tuple[int, int]]:
        """Numbers of the items in a text, each with its distance."""
        if self.tree is None:
            self._build()
        content, starts = f" {plain(text)} ", defaultdict(set)
        for last, places in self.tree.iter(content):
            for number, end in places:
                starts[number].add(last + 1 - end)
        for number, found in starts.items():
            item = self.items[number][1]
            budget = allowed_edits(item)
            least, begin, until = budget + 1, None, -1
            for start in [*sorted(found), None]:
                if begin is not None and (start is None or start - budget > until):
                    least = min(least, edit_distance(item, content[begin:until]))
                    begin = None
                if start is not None:
                    begin = max(0, start - budget) if begin is None else begin
                    until = start + len(item) + budget
            if least <= budget:
                yield number, least


def find_items(documents: DataFrame, benchmark: DataFrame, block: int = BLOCK, least_chars: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id, item_id, edits``.

    Texts and items are compared as lower-case words. An item may differ by one
    edit for every ``CHARS_PER_EDIT`` of its characters; one under ``SHORT`` characters
    must stand there as whole words, unchanged. Null items and those without a word are passed
    over, as are items under ``least_chars`` characters: short ones may be too common
    to condemn a text. Repeated rows give repeated pairs. The items are a query set: each block of them is sent to the
    workers and takes one pass over the documents.
    """
    spark = documents.sparkSession
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("item_id", benchmark.schema["item_id"].dataType),
            T.StructField("edits", T.IntegerType()),
        ]
    )
    rows = ((row.item_id, plain(row.text)) for row in benchmark.select("item_id", "text").toLocalIterator())
    items = (row for row in rows if len(row[1]) >= max(least_chars, 1))
    found = spark.createDataFrame([], schema)
    while part := list(islice(items, block)):
        search = spark.sparkContext.broadcast(PieceSearch(part))

        def matches(batches: Iterator[pd.DataFrame], search=search) -> Iterator[pd.DataFrame]:
            known = search.value
            for batch in batches:
                pairs = [
                    (doc_id, known.items[number][0], edits)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for number, edits in known.matches(text)
                ]
                yield pd.DataFrame(pairs, columns=["doc_id", "item_id", "edits"])

        found = found.unionByName(documents.select("doc_id", "text").mapInPandas(matches, schema))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that contains an item of ``benchmark``, with the item and its edits."""
    return find_items(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
