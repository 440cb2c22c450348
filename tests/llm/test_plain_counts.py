"""Text counts and secret spans against plain-Python versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from carecount.llm import outliers, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows of eight."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if count[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_a_plain_version(spark):
    rng = random.Random(3)
    pieces = ["a", "b", "é", "😀", "<b>", "$", " ", " ", "\n", "\n", "\t", "\x0b", " ", "word ", "a b\n"]
    texts = [None, "", " \n ", "x " * 30_000, "\n".join(["one line"] * 9), " ".join("abcdefgh" * 2), " ".join("abcdefgh" + "x" + "abcdefgh")]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 150))) for _ in range(150)]
    rows = [(i, text, "en", None) for i, text in enumerate(texts)]
    found = outliers.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    counts = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()}
    assert counts == {i: plain_counts(text) for i, text in enumerate(texts)}


def plain_secrets(text: str) -> str:
    """Spans by start and then by kind; what is too short is dropped after matching."""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 12]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(span for *_, span in sorted(found))


def test_secret_spans_match_a_plain_version(spark):
    # Credentials made up for the test.
    rng = random.Random(4)
    pieces = [
        "password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "é", "😀", "\n", "AKIA", "ABCDEFGH12",
        "deadbeef", "0123", "hunter2", "x+/_.=-", "Z",
    ]
    texts = ["", "token=" * 40, "AKIA" * 9, "secret: " + "ab" * 5_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: r.spans for r in rows.select("id", secrets.span_text(secrets.find_secrets(F.col("text"))).alias("spans")).collect()}
    assert found == {i: plain_secrets(text) for i, text in enumerate(texts)}
    assert sum(map(bool, found.values())) > 100
