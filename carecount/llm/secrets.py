"""Scan every version of every file for secrets, each distinct content once.

The ledger is a table of (blob, rules, spans) rows in shared storage: a blob is
the SHA-256 of a content, and ``rules`` a digest of the rule set. A run hashes
all versions, scans only contents that the ledger does not hold for the current
rules, appends them, and joins the findings back to all paths. Every ledger row
is complete in itself, so a run that stops half-way only leaves less to scan.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecount.llm.shared import read_documents, saved
from carecount.sources.store import exists, work_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are findings."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = "blob string, rules string, spans " + SPANS


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rank: int, rule: Rule) -> Column:
    """Code-point spans of one rule's findings, leftmost and without overlaps.

    The pieces between matches and the matches themselves tile the text, so
    their lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    pieces = F.split(text, rule.pattern)
    value = (lambda m: F.regexp_extract(m, rule.pattern, rule.group)) if rule.group else (lambda m: m)
    steps = F.zip_with(
        F.slice(pieces, 1, F.size(pieces) - 1),
        found,
        lambda gap, m: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(m).alias("length"), F.char_length(value(m)).alias("value")
        ),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(step["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    spans = F.aggregate(steps, start, add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text, ordered by start and then by the rules' order."""
    return F.array_sort(F.concat(*[_rule_spans(text, rank, rule) for rank, rule in enumerate(rules)]))


def _blob(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every version: ``path, blob, spans``, one row for each row given.

    ``versions`` has ``path`` and ``text``, one row for each historical version
    of a file; several paths and versions may hold one content. A null text
    counts as empty, a null path is kept. ``ledger`` is a folder that this and
    later runs share.
    """
    spark = versions.sparkSession
    content = F.coalesce(versions["text"], F.lit(""))
    rows = versions.select("path", _blob(content).alias("blob"), F.xxhash64("path").alias("path_key"))
    hashed = saved(rows, "secret-versions")
    version = rules_version(rules)

    def known() -> DataFrame:
        return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)

    # One version of each unseen content is scanned; a content may have many paths, a path key has few.
    unseen = hashed.groupBy("blob").agg(F.min("path_key").alias("path_key"))
    if exists(spark, ledger):
        unseen = unseen.join(known(), "blob", "left_anti")
    unseen = saved(unseen, "secret-unseen")
    texts = versions.select(content.alias("text"), _blob(content).alias("blob"), F.xxhash64("path").alias("path_key"))
    scanned = texts.join(unseen.hint("shuffle_hash"), ["blob", "path_key"], "left_semi")
    scanned.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans")).write.mode(
        "append"
    ).parquet(ledger)
    # A version listed twice was scanned twice, with equal spans.
    findings = known().where(F.size("spans") > 0).groupBy("blob").agg(F.max("spans").alias("spans"))
    return hashed.join(findings, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, their digest, and all spans."""
    versions = read_documents(spark, tables_dir).select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, work_dir(spark, tables_dir, "secret_ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(rule.kind) for rule in RULES],
        F.sha2(span_text(F.col("spans")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
