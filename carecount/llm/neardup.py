"""Find near-duplicate documents with an inverted join of MinHash signatures.

Every distinct set of word shingles gets a signature of minimum hashes, one for each
coordinate. Sets post themselves under coordinate-value pairs. All sets take these in
one order, rare pairs first, so two sets that agree in enough coordinates always meet
under one of their first pairs, and values that a common passage or template brings into
many signatures are not reached.

Neighbours in the posting lists are compared first, which joins most of each large
group at little cost. Lists that lie within one group are then skipped, and only
pairs between groups are made from the others. Texts on one template agree in nearly as
many coordinates as near copies do and crowd the same lists. Crowded lists are split:
their members meet under their rarest shingles instead, which similar sets always share and
a template does not bring. Pairs whose signatures agree in too few coordinates are
dropped, and every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.components import components
from carecount.llm.shared import read_documents, saved

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent of the union.
PERCENT = 75
#: Minimum hashes of a set; two sets of similarity 0.75 agree in 72 of them on average, with a deviation of 4.
COORDINATES = 96
#: Coordinates in which two sets must agree to be confirmed.
LEAST_SHARED = 56
#: Sets that agree in that many coordinates have one of their first pairs in common.
POSTED = COORDINATES - LEAST_SHARED + 1
#: Posted pairs that neighbours must share to be compared before all others.
NEIGHBOUR_SHARED = 2
#: Sets in a posting list beyond which it is split by shingles.
CROWDED = 8
#: Counters of coordinate-value pairs, or shingles. Those that share a counter only seem less rare, to all sets alike.
COUNTERS = 1 << 18
FACTORS = np.random.default_rng(7).integers(2**63, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, kept while a worker lives."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles, A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    width = min(SHINGLE_WORDS, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(found) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(sets: np.ndarray) -> tuple[bytes, bytes]:
    """The minimum of each coordinate's hash over a set, with 32 bits each and with 8 bits each."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(sets), 4096):
        least = np.minimum(least, (sets[None, start : start + 4096] * FACTORS[:, None]).min(axis=1))
    least = (least >> np.uint64(32)).astype(np.uint32)
    return least.tobytes(), least.astype(np.uint8).tobytes()


def _signatures(documents: DataFrame) -> DataFrame:
    @F.pandas_udf("n_shingles long, set_id binary, signature binary, short binary")
    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text)
            rows.append((len(found), blake2b(found.tobytes(), digest_size=16).digest(), *signature(found)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature", "short"])

    return saved(documents.select("doc_id", signed("text").alias("set")).select("doc_id", "set.*"), "signatures")


def _matrix(signatures: pd.Series, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), kind).reshape(-1, COORDINATES)


def pair_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each coordinate-value pair of each signature."""
    keys = (signatures.astype(np.uint64) << np.uint64(7) | np.arange(COORDINATES, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _rarity(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What orders keys, rare ones first, alike for all sets."""
    return counts[_counter(keys)].astype(np.uint64) << np.uint64(32) | keys >> np.uint64(32)


def rarest(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``POSTED`` keys of each row, rare ones first."""
    order = np.argsort(_rarity(keys, counts), axis=1, kind="stable")
    return np.take_along_axis(keys, order[:, :POSTED], axis=1)


def first_shingles(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest quarter of a set's shingles and one more.

    Two similar sets share three quarters of the larger one, so not all that they share lies behind these.
    """
    keys = found * np.uint64(0xD6E8FEB86659FD93)
    return found[np.lexsort((found, _rarity(keys, counts)))][: len(found) * (100 - PERCENT) // 100 + 1]


def _key_counts(rows: DataFrame, column: str, keys_of: Callable[[pd.Series], np.ndarray]) -> np.ndarray:
    """How many rows have a key on each counter, over all rows."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counts += np.bincount(_counter(keys_of(batch[column])), minlength=COUNTERS)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": found, "n": counts[found]})

    # At most one row for each counter comes back.
    totals = rows.select(column).mapInPandas(counted, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["counter"]] = totals["n"]
    return np.minimum(counts, 2**32 - 1)


def _postings(sets: DataFrame) -> DataFrame:
    """``doc_id, pair`` for each coordinate-value pair under which a set is posted."""
    counts = sets.sparkSession.sparkContext.broadcast(_key_counts(sets, "signature", lambda s: pair_keys(_matrix(s)).ravel()))

    @F.pandas_udf("array<long>")
    def posted(signatures: pd.Series) -> pd.Series:
        return pd.Series(list(rarest(pair_keys(_matrix(signatures)), counts.value).view(np.int64)))

    return saved(sets.select("doc_id", F.explode(posted("signature")).alias("pair")), "postings")


def _agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared`` of the pairs that agree in enough coordinates, and in how many they do."""

    @F.pandas_udf("int")
    def shared(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series((_matrix(first, np.uint8) == _matrix(second, np.uint8)).sum(axis=1))

    ends = [sets.select(F.col("doc_id").alias(end), F.col("short").alias(f"short_{end}")) for end in ("a", "b")]
    met = pairs.join(ends[0], "a").join(ends[1], "b")
    return saved(met.select("a", "b", shared("short_a", "short_b").alias("shared")).where(F.col("shared") >= LEAST_SHARED), "candidate-pairs")


def _neighbours(postings: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that stand next to each other in several posting lists."""
    before = F.lag("doc_id").over(Window.partitionBy("pair").orderBy("doc_id"))
    met = postings.select(before.alias("a"), F.col("doc_id").alias("b")).where("a is not null").groupBy("a", "b").count()
    return met.where(F.col("count") >= NEIGHBOUR_SHARED).select("a", "b")


def _between_groups(lists: DataFrame, key: str, may_meet: Column | None = None) -> DataFrame:
    """All pairs ``a, b`` of sets in different groups with one ``key``, or those of them that ``may_meet``."""
    left, right = lists.alias("l"), lists.alias("r")
    which = F.col("l.group") < F.col("r.group") if may_meet is None else (F.col("l.group") != F.col("r.group")) & may_meet
    met = left.join(right, (F.col(f"l.{key}") == F.col(f"r.{key}")) & which)
    return met.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))


def _mixed(rows: DataFrame, key: str) -> DataFrame:
    """The rows of lists that hold sets of several groups, with the length ``n`` of their list."""
    same = Window.partitionBy(key)
    sized = rows.select("*", F.min("group").over(same).alias("low"), F.max("group").over(same).alias("high"), F.count("*").over(same).alias("n"))
    return sized.where("low < high").drop("low", "high")


def _open_pairs(documents: DataFrame, postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups, with all that are similar enough among them."""
    lists = saved(_mixed(_grouped(postings, groups, {"doc_id": "group"}), "pair"), "posting-lists")
    crowded = saved(lists.where(F.col("n") > CROWDED).select("doc_id", "group").distinct(), "crowded-sets")
    texts = saved(documents.select("doc_id", "text").join(crowded, "doc_id"), "crowded-texts")
    shingled = lambda texts: np.concatenate([np.empty(0, np.uint64), *map(shingles, texts)]) * np.uint64(0xD6E8FEB86659FD93)
    counts = documents.sparkSession.sparkContext.broadcast(_key_counts(texts, "text", shingled))

    @F.pandas_udf("size long, first array<long>")
    def posted(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(text) for text in texts]
        return pd.DataFrame({"size": [len(s) for s in sets], "first": [first_shingles(s, counts.value).view(np.int64) for s in sets]})

    firsts = texts.select("doc_id", "group", posted("text").alias("set")).select("doc_id", "group", "set.*")
    rare = saved(_mixed(firsts.select("doc_id", "group", "size", F.posexplode("first").alias("place", "shingle")), "shingle"), "shingle-lists")
    # Of two similar sets the smaller one shares at least 2p / (1 + p) of its shingles, so it needs to post fewer of them.
    few = F.col("l.place") <= F.col("l.size") - F.ceil(F.col("l.size") * 2 * PERCENT / (100 + PERCENT))
    by_shingle = _between_groups(rare, "shingle", few & (F.struct("l.size", "l.doc_id") < F.struct("r.size", "r.doc_id")))
    pairs = _between_groups(lists.where(F.col("n") <= CROWDED), "pair").union(by_shingle)
    return pairs.distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are similar enough.

    The text of each ``b`` travels to its ``a``; rows are sorted so that the text
    of ``a`` comes first and one set at a time is held.
    """
    own = pairs.select("a").distinct().join(texts, F.col("a") == F.col("doc_id")).select("a", F.lit(None).cast("long").alias("b"), "text")
    others = pairs.join(texts, F.col("b") == F.col("doc_id")).select("a", "b", "text")
    # Pairs of one document are spread over parts, each with a copy of that document's text.
    parts = F.pmod(F.xxhash64("b"), F.lit(8))
    split = others.withColumn("part", parts.cast("int")).unionByName(
        own.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .join(pairs.select("a", parts.cast("int").alias("part")).distinct(), ["a", "part"], "left_semi")
        .select("a", "b", "text", "part")
    )
    met = split.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for a, b, missing, text in zip(batch["a"], batch["b"], batch["b"].isna(), batch["text"], strict=True):
                if missing:
                    first = shingles(text)
                    continue
                second = shingles(text)
                both = len(np.intersect1d(first, second, assume_unique=True))
                if 100 * both >= PERCENT * (len(first) + len(second) - both):
                    linked.append((a, int(b)))
            yield pd.DataFrame(linked, columns=["a", "b"])

    return met.select("a", "b", "text").mapInPandas(compare, "a long, b long")


def _texts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every document in a pair."""
    members = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return saved(documents.select("doc_id", "text").join(saved(members, "candidates"), "doc_id", "left_semi"), "candidate-texts")


def _grouped(rows: DataFrame, groups: DataFrame, ends: dict[str, str]) -> DataFrame:
    """``rows`` with the group of each id, or the id itself; ``ends`` maps id columns to the new ones."""
    for end, name in ends.items():
        named = groups.select(F.col("node").alias(end), F.col("component").alias(name))
        rows = rows.join(named, end, "left").withColumn(name, F.coalesce(name, end))
    return rows


def _groups(links: DataFrame) -> DataFrame:
    return saved(components(links), "groups")


def _connecting_links(documents: DataFrame, pairs: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and confirmed pairs, which connect everything the candidate pairs can connect.

    Each group confirms its best pair first; what this joins needs no further comparison.
    """
    texts, ends = _texts(documents, pairs), {"a": "group_a", "b": "group_b"}
    grouped = _grouped(pairs, groups, ends)
    best = F.max_by(F.struct("a", "b"), F.struct("shared", -F.col("a"), -F.col("b"))).alias("pair")
    sides = grouped.select(F.col("group_a").alias("g"), "a", "b", "shared").union(grouped.select("group_b", "a", "b", "shared"))
    chosen = saved(sides.groupBy("g").agg(best).select("pair.*").distinct(), "chosen-pairs")
    links = links.union(saved(_confirmed(chosen, texts), "confirmed-pairs"))
    rest = _grouped(pairs.join(chosen, ["a", "b"], "left_anti"), _groups(links), ends).where("group_a != group_b")
    return links.union(saved(_confirmed(rest.select("a", "b"), texts), "confirmed-pairs"))


def _links(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed pairs of similar sets, enough to connect each group of them."""
    postings = _postings(sets)
    near = _agreeing(_neighbours(postings), sets)
    links = saved(_confirmed(near.select("a", "b"), _texts(documents, near)), "confirmed-pairs")
    groups = _groups(links)
    return _connecting_links(documents, _agreeing(_open_pairs(documents, postings, groups), sets), groups, links)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets of shingles have at least three
    quarters of their union in common. ``component_id`` is the smallest id that
    links reach, and that document is the one kept. Texts without words are
    linked with nothing. Rows with a null id are kept, with a null component.
    """
    signed = _signatures(documents)
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = saved(filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    sets = filled.join(first, (filled["doc_id"] == first["first_id"]) & (filled["set_id"] == first["set_id"])).select("doc_id", "signature", "short")
    links = _links(documents, saved(sets.dropDuplicates(["doc_id"]), "posted-sets"))
    group = _groups(links).select(F.col("node").alias("first_id"), "component")
    known = first.join(group, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        signed.join(known, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``."""
    return near_duplicates(read_documents(spark, tables_dir))
