"""Column functions against plain-Python definitions of the same rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carecount.functions.age import age_category, band_limits
from carecount.functions.text import normalize_sex, parse_int, strip

# Text built from digits, signs, separators, letters and several kinds of white space.
CELLS = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-., \t  　\x1cABCMFmfx", max_size=14),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
)


def py_parse_int(cell):
    if cell is None:
        return None
    s = cell.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    value = int(s)
    return value if -(2**31) <= value < 2**31 else None


def py_sex(cell):
    if cell is None:
        return None
    s = cell.strip().upper()
    return {"M": "MASCULINO", "F": "FEMENINO"}.get(s, s)


def evaluate(spark, cells, *columns):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    return [tuple(r)[1:] for r in df.select("i", *columns).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=40))
def test_text_rules(spark, cells):
    got = evaluate(spark, cells, parse_int("c").alias("n"), strip("c").alias("s"), normalize_sex("c").alias("x"))
    expected = [(py_parse_int(c), None if c is None else c.strip(), py_sex(c)) for c in cells]
    assert got == expected


BANDS = st.one_of(
    st.none(),
    st.sampled_from(["00-04", "05-11", "12-17", "18-29", "30-59", "60+", "60-69", "70+", "DESCONOCIDO", " 60+", "18-29 "]),
    st.from_regex(r"\A[0-9]{1,3}(-[0-9]{1,3}|\+)?\Z"),
)

CATEGORY = {
    "00-04": "INFANCIA", "05-11": "INFANCIA", "12-17": "ADOLESCENCIA", "18-29": "ADULTOS",
    "30-59": "ADULTOS", "60+": "ADULTOS_MAYORES", "60-69": "ADULTOS_MAYORES", "70+": "ADULTOS_MAYORES",
}


def py_band(cell):
    if cell is None:
        return (None, None)
    m = re.fullmatch(r"([0-9]+)-([0-9]+)", cell)
    if m:
        return (int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"([0-9]+)\+", cell)
    return (int(m.group(1)), 120) if m else (None, None)


@settings(max_examples=25, deadline=None)
@given(st.lists(BANDS, min_size=1, max_size=40))
def test_age_rules(spark, cells):
    lo, hi = band_limits("c")
    got = evaluate(spark, cells, age_category("c").alias("a"), lo.alias("lo"), hi.alias("hi"))
    expected = [(CATEGORY.get(c, "ADULTOS"), *py_band(c)) for c in cells]
    assert got == expected
