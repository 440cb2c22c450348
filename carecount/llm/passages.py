"""Remove long passages that a corpus holds more than once.

A byte goes if a string of 400 bytes that covers it also starts anywhere else.
Every such string contains an anchor, the smallest hash among its 32-byte pieces,
so equal strings have equal anchors at equal places. The starts that share an
anchor form a slice, and only slices whose anchor occurs elsewhere can repeat:

- slices that are equal as a whole repeat as a whole, by count;
- the others meet in blocks, one copy of each. A block gets a run-length index: a
  Burrows-Wheeler transform of which only the ends of its runs are measured.
  Between run ends, the length of the longest match grows by one from each
  position to the one before it, which gives the matching statistics of all
  positions in one stream;
- an anchor with too many different slices for a block has them cut into shorter
  slices with longer common parts, until they fit a block or are single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecount.llm.shared import read_documents, saved

LENGTH = 400
PIECE = 32
#: Different slices under one anchor that one block may hold, and bytes at which a block is full. A slice has at
#: most 768 bytes and a separator, so a block has under 2^21 symbols and three of its positions fit a 64-bit number.
BLOCK_SLICES = 1_300
BLOCK_BYTES = 1 << 20
PLACE_BITS = 21
#: Starts in the shorter slices into which those with a very common anchor are cut, step by step.
SHORTER = (93, 24, 6, 1)
CHUNK = 1 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE = "row_key long, start long, starts int, lead int, anchor long, whole long"


def piece_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position on."""
    mixed = (raw.astype(np.uint64) + np.uint64(1)) * ODD
    width = 1
    while width < PIECE:
        mixed = (mixed[:-width] ^ (mixed[:-width] >> np.uint64(31))) * ODD + mixed[width:]
        width *= 2
    return mixed ^ (mixed >> np.uint64(29))


def _digest(part: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)


def slices(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Start, number of starts, bytes before the anchor, its hash and the whole slice's, for all starts of a text."""
    reach = LENGTH - PIECE + 1
    for begin in range(0, len(text) - LENGTH + 1, CHUNK):
        raw = np.frombuffer(text, np.uint8)[begin : begin + CHUNK + LENGTH - 1]
        hashes = piece_hashes(raw)
        # The place in the low bits makes the leftmost of equal hashes the anchor.
        places = np.arange(len(hashes), dtype=np.uint64)
        least, width = (hashes >> np.uint64(21) << np.uint64(21)) | places, 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
        firsts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        counts = np.diff(np.append(firsts, len(least)))
        places = (least[firsts] & np.uint64((1 << 21) - 1)).astype(np.int64)
        anchors = hashes[places].view(np.int64)
        for first, count, place, anchor in zip(firsts.tolist(), counts.tolist(), places.tolist(), anchors.tolist(), strict=True):
            start = begin + first
            yield start, count, place - first, anchor, _digest(text[start : start + count - 1 + LENGTH])


def repeated_starts(texts: list[bytes]) -> np.ndarray:
    """For all positions of the joined texts, whether the 400 bytes from there on stand in them twice.

    The texts are joined with a separator of its own after each of them.
    """
    k = len(texts)
    joined = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.int64) + k, i) for i, t in enumerate(texts)])
    n, base = len(joined), k + 256
    # Ranks of the suffixes by their first 3, 6, 12 ... symbols, until all of them differ. A rank is the
    # first slot of its equals, so only those that are still tied are sorted again, each in its slots. Tied
    # suffixes have no separator in the compared part and go on behind it. Numbers that hold rank and
    # position sort much faster than positions by rank.
    padded = np.append(joined, [0, 0])
    key = (padded[:n] * base + padded[1 : n + 1]) * base + padded[2:]
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    ranks, width, slots, tied = [], 3, np.arange(n), np.arange(n)
    while len(slots):
        key = np.sort(key << PLACE_BITS | tied)
        key, tied = key >> PLACE_BITS, key & ((1 << PLACE_BITS) - 1)
        order[slots] = tied
        first = np.append(True, key[1:] != key[:-1])
        rank[tied] = np.maximum.accumulate(np.where(first, slots, 0))
        ranks.append((width, rank.astype(np.int32)))
        again = ~(first & np.append(first[1:], True))
        slots, tied = slots[again], tied[again]
        key = rank[tied] << PLACE_BITS | rank[(tied + width) % n]
        width *= 2
    before = joined[order - 1]
    heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
    previous = np.empty(n, np.int64)
    previous[order] = np.roll(order, 1)

    # Only the positions in front of run heads are measured.
    measured = np.zeros(n, bool)
    measured[order[heads] - 1] = measured[-1] = True
    sampled = np.flatnonzero(measured)
    one, two = sampled.copy(), previous[sampled]
    for width, rank in [*reversed(ranks), (1, joined), (1, joined)]:
        step = width * (rank[one] == rank[two])
        one += step
        two += step
    # A match that reaches a place reaches it from every position since the last measured one.
    matched = np.repeat(one, np.diff(sampled, prepend=-1)) - np.arange(n)
    ends = np.flatnonzero(joined < k)
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    twice = (matched >= LENGTH) & (room >= LENGTH)
    twice[previous[twice]] = True
    return twice


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First position and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _index_blocks(met: DataFrame) -> DataFrame:
    """Repeated starts among different slices that share an anchor."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def repeats(block: list[tuple]) -> pd.DataFrame:
            found, at = [], 0
            flags = repeated_starts([row[3] for row in block]) if len(block) > 1 else None
            for row_key, start, starts, text, _ in block:
                if flags is not None:
                    found += [(row_key, start + first, count) for first, count in _runs(flags[at : at + starts])]
                at += len(text) + 1
            return pd.DataFrame(found, columns=["row_key", "start", "starts"])

        block, size = [], 0
        for batch in batches:
            for row in zip(batch["row_key"], batch["start"], batch["starts"], batch["text"], batch["anchor"], strict=True):
                if size >= BLOCK_BYTES and row[4] != block[-1][4]:
                    yield repeats(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[3])
        if block:
            yield repeats(block)

    ordered = met.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.select("row_key", "start", "starts", "text", "anchor").mapInPandas(search, "row_key long, start long, starts int")


def _cut(rows: DataFrame, width: int) -> DataFrame:
    """Slices of at most ``width`` starts; the anchor becomes the part that all of them share.

    Cuts lie at fixed distances from the old anchor, so equal strings are cut alike.
    """

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row_key, start, starts, lead, text in zip(*(batch[c] for c in batch.columns), strict=True):
                first = 0
                while first < starts:
                    least = (lead - first) // width * width
                    count = min(lead - first - least + 1, starts - first)
                    whole = text[first : first + count - 1 + LENGTH]
                    shared = text[max(0, lead - least) : lead - least - width + 1 + LENGTH]
                    out.append((row_key, start + first, count, lead - first, _digest(shared), _digest(whole), whole))
                    first += count
            yield pd.DataFrame(out, columns=["row_key", "start", "starts", "lead", "anchor", "whole", "text"])

    return rows.select("row_key", "start", "starts", "lead", "text").mapInPandas(parts, SLICE + ", text binary")


def _texts(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows`` with the text of each slice; the slices of a document travel to it together."""
    wanted = rows.groupBy("row_key").agg(F.collect_list(F.struct("start", "starts", "lead", "anchor", "different")).alias("slices"))
    met = documents.join(saved(wanted, "passage-slices").hint("shuffle_hash"), "row_key")
    one = F.explode("slices").alias("slice")
    length = F.col("slice.starts") - 1 + LENGTH
    return met.select("row_key", "text", one).select(
        "row_key", "slice.*", F.substring("text", (F.col("slice.start") + 1).cast("int"), length.cast("int")).alias("text")
    )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``row_key, start, starts``: runs of positions from which 400 bytes repeat elsewhere.

    ``documents`` has ``row_key`` and ``text`` as bytes.
    """

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                rows = [(key, *row) for key, text in zip(part["row_key"], part["text"], strict=True) for row in slices(text)]
                yield pd.DataFrame(rows, columns=["row_key", "start", "starts", "lead", "anchor", "whole"])

    long_enough = documents.where(F.octet_length("text") >= LENGTH).select("row_key", "text")
    level = saved(long_enough.mapInPandas(sliced, SLICE), "passage-anchors")
    spans = []
    for width in (*SHORTER, None):
        one = F.xxhash64("row_key", "start")
        classes = level.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(one).alias("pick"))
        anchors = classes.groupBy(F.col("anchor").alias("of_anchor")).agg(F.sum("n").alias("all"), F.count("*").alias("different"))
        shared = classes.join(anchors.where("all > 1"), F.col("anchor") == F.col("of_anchor")).drop("of_anchor", "all")
        met = saved(level.join(saved(shared, "passage-classes"), ["anchor", "whole"]), "passage-shared")
        spans.append(met.where("n > 1").select("row_key", "start", "starts"))
        mixed = met.where((F.col("different") > 1) & (F.col("pick") == one))
        texts = saved(mixed if "text" in mixed.columns else _texts(mixed, documents), "passage-texts")
        spans.append(saved(_index_blocks(texts.where(F.col("different") <= BLOCK_SLICES)), "passage-repeats"))
        common = texts.where(F.col("different") > BLOCK_SLICES)
        if width is None or common.isEmpty():
            break
        level = saved(_cut(common, width), "passage-anchors")
    out = spans[0]
    for more in spans[1:]:
        out = out.union(more)
    return out


def _without(text: bytes, packed: np.ndarray | None) -> tuple[int, int, str]:
    """Bytes removed, runs removed, and the hash of what stays."""
    if packed is None or not len(packed):
        return 0, 0, hashlib.sha256(text).hexdigest()
    starts = np.asarray(packed, np.int64)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts >> 9, 1)
    np.add.at(edges, (starts >> 9) + (starts & 511) - 1 + LENGTH, -1)
    gone = edges.cumsum()[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document.

    Texts are taken as UTF-8 bytes, null as empty. Overlapping strings are judged
    on the texts as given, in the same document too; no string crosses from one
    document into another. Repeated rows count as copies of each other.
    """
    rows = documents.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    # A slice has at most 369 starts.
    packed = F.shiftleft("start", 9) + F.col("starts")
    spans = saved(repeated_spans(rows).groupBy("row_key").agg(F.collect_set(packed).alias("spans")), "passage-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept_sha256 string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_without(text, found) for text, found in zip(texts, spans, strict=True)],
            columns=["n_removed", "n_spans", "kept_sha256"],
        )

    joined = rows.join(spans.hint("shuffle_hash"), "row_key", "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), kept("text", "spans").alias("kept")).select(
        "doc_id", "n_bytes", "kept.*"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document of ``documents`` without its repeated passages."""
    return remove_repeats(read_documents(spark, tables_dir))
