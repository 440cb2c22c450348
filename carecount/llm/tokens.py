"""Count the tokens of every text without encoding every text.

A byte-level BPE tokenizer cuts a text into pre-tokens and merges inside each of
them only, so a text's length in tokens is the sum over its pre-tokens. Each
worker holds a table of pre-token lengths: the frequent ones come by broadcast,
any other is encoded once and kept. No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, cached_property

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carecount.llm.shared import read_documents

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters, in the faster of the two libraries.
ASCII_PRE_TOKENS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

#: Documents that the frequent pre-tokens are taken from, and how many of those are sent to the
#: workers. Both bound the broadcast and change the speed only, never a count.
SAMPLE_DOCUMENTS = 2_000
FREQUENT = 65_536
#: Entries a worker keeps before it starts again from the frequent ones.
WORKER_ENTRIES = 1_000_000


@cache
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def pre_tokens(text: str) -> list[str]:
    return (ASCII_PRE_TOKENS if text.isascii() else PRE_TOKENS).findall(text)


class TokenLengths(dict):
    """Tokens in each pre-token; a missing one is encoded and kept."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.definition, self.frequent = definition, frequent

    def __reduce__(self):
        return TokenLengths, (self.definition, self.frequent)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Held here, since finding it by its long definition costs more than encoding a word."""
        return _tokenizer(self.definition)

    def __missing__(self, piece: str) -> int:
        if len(self) >= WORKER_ENTRIES:
            self.clear()
            self.update(self.frequent)
        length = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return length

    def added(self) -> re.Pattern | None:
        """Matches the strings that the tokenizer takes out of a text before anything else."""
        strings = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len)
        return re.compile("|".join(map(re.escape, reversed(strings)))) if strings else None

    def count(self, texts: pd.Series) -> list[int]:
        length, added = self.__getitem__, self.added()
        counts = []
        for text in texts:
            parts = added.split(text or "") if added else [text or ""]
            counts.append(len(parts) - 1 + sum(sum(map(length, pre_tokens(part))) for part in parts))
        return counts


def frequent_lengths(documents: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a bounded sample of documents."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(pre_tokens(text))
        pieces = [piece for piece, _ in seen.most_common(FREQUENT)]
        encoded = _tokenizer(definition).encode_batch(pieces, add_special_tokens=False)
        yield pd.DataFrame({"piece": pieces, "length": [len(e.ids) for e in encoded]})

    table = chosen.select("text").limit(2 * SAMPLE_DOCUMENTS).repartition(1).mapInPandas(lengths, "piece string, length int")
    return {row.piece: row.length for row in table.collect()}


def count_tokens(documents: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Counts are those of
    the tokenizer itself on the whole text, without begin or end tokens; a
    special string inside a text is one token. A null text counts as empty.
    """
    known = documents.sparkSession.sparkContext.broadcast(TokenLengths(definition, frequent_lengths(documents, definition)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(known.value.count(texts), dtype="int64")

    counted = documents.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return count_tokens(read_documents(spark, tables_dir), definition)
