"""Fill-in-the-middle against a plain version, and back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carecount.llm import infill
from carecount.llm.infill import UnitTree, fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    draw = random.Random(1)
    odd = [None, "", "é", "a", "with <P> inside", "<<P", "a\nb\r\n", "𝄞" * 5000, "x" * 20_000, "long words " * 30_000]
    texts = odd + ["".join(draw.choices("abZ é𝄞<PSM>\n1", k=draw.randint(1, 12_000))) for _ in range(150)]
    rows = [(i, t, "old", 7) for i, t in enumerate(texts)] + [(None, "no id here", "old", 7), (5, texts[5], "old", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string, whole int")
    made = fill_in_middle(documents)
    found = made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", restored("output", "form").alias("back"), "whole")
    seen = found.collect()
    assert len(seen) == len(rows) and {r.form for r in seen} == {"plain", "psm", "spm"}
    for row in seen:
        text = row.text or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain(row.doc_id, text)
        assert row.back == text and row.whole == 7
    assert fill_in_middle(documents.limit(0)).isEmpty()


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_every_cut_lies_before_its_unit(monkeypatch, block):
    monkeypatch.setattr(infill, "BLOCK", block)
    text = "ab, cdefghijkl é𝄞 m\n\nnop" * 3
    units = UNIT.findall(text)
    tree = UnitTree(text)
    assert tree.units == len(units)
    assert [tree.cut(n) for n in range(len(units) + 1)] == [len("".join(units[:n])) for n in range(len(units) + 1)]


def test_ambiguous_marks_are_refused(spark):
    documents = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    for marks in (("<P>", "<P>", "<M>"), ("a", "ba", "c"), ("<P", "<P>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(documents, marks=marks)
    other = fill_in_middle(documents, plain=0, marks=("<|pre|>", "<|suf|>", "<|mid|>"))
    assert other.select(restored(F.col("output"), F.col("form"), ("<|pre|>", "<|suf|>", "<|mid|>"))).first()[0] == "text"
