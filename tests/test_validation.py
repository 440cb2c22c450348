"""Validators and the exact extract profile against plain-Python versions of their rules."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from carecount.plans import reports

SEXES = {"MASCULINO", "FEMENINO"}
AGES = {"00-04", "05-11", "12-17", "18-29", "30-59", "60+"}
PLANS = {"SEGURO GRATUITO", "SEGURO PARA TODOS", "SEGURO MICROEMPRESA", "SEGURO INDEPENDIENTE", "SEGURO EMPRENDEDOR"}


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def read(tables, name):
    df = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


def present(v):
    return v is not None


def length_between(v, lo, hi):
    return v is not None and lo <= len(v) <= hi


def at_most(v, n):
    return v is None or len(v) <= n


def errors_of(checks):
    return sorted(name for name, ok in checks if not ok)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_visits(spark, tables):
    got = by_key(reports.validate_visits(spark, tables), "visit_id")
    for r in read(tables, "visits").itertuples():
        expected = errors_of([
            ("year", r.year is not None and 2020 <= r.year <= 2025),
            ("month", r.month is not None and 1 <= r.month <= 12),
            ("region", length_between(r.region, 3, 100)),
            ("province", at_most(r.province, 100)),
            ("district", at_most(r.district, 100)),
            ("sex", r.sex in SEXES),
            ("age_group", r.age_group in AGES),
            ("visit_count", r.visit_count is not None and r.visit_count >= 0),
            ("plan_id", present(r.plan_id)),
            ("facility_id", present(r.facility_id)),
            ("service_id", present(r.service_id)),
        ])
        row = got[r.visit_id]
        assert row["errors"] == expected and row["valid"] == (not expected)


def test_facilities(spark, tables):
    got = by_key(reports.validate_facilities(spark, tables), "facility_id")
    for r in read(tables, "facilities").itertuples():
        code_ok = length_between(r.facility_code, 3, 50) and re.fullmatch(r"[A-Za-z0-9]+", r.facility_code) is not None
        name_ok = r.facility_name is not None and len(r.facility_name) <= 200 and len(r.facility_name.strip()) >= 3
        expected = errors_of([
            ("facility_code", code_ok),
            ("facility_name", name_ok),
            ("facility_level", r.facility_level in {"I", "II", "III"}),
            ("facility_region", length_between(r.facility_region, 3, 100)),
            ("facility_province", at_most(r.facility_province, 100)),
            ("facility_district", at_most(r.facility_district, 100)),
        ])
        row = got[r.facility_id]
        assert row["errors"] == expected
        assert row["clean_code"] == (r.facility_code.upper() if code_ok else None)
        assert row["clean_name"] == (r.facility_name.strip() if name_ok else None)


def test_services(spark, tables):
    got = by_key(reports.validate_services(spark, tables), "service_id")
    for r in read(tables, "services").itertuples():
        name_ok = r.service_name is not None and len(r.service_name) <= 200 and len(r.service_name.strip()) >= 3
        category_ok = at_most(r.service_category, 100)
        row = got[r.service_id]
        assert row["errors"] == errors_of([("service_name", name_ok), ("service_category", category_ok)])
        assert row["clean_name"] == (r.service_name.strip() if name_ok else None)
        cleaned = r.service_category.strip() if r.service_category is not None else None
        assert row["clean_category"] == (cleaned if category_ok and cleaned else None)


def test_plans(spark, tables):
    got = by_key(reports.validate_plans(spark, tables), "plan_id")
    for r in read(tables, "plans").itertuples():
        expected = errors_of([("plan_name", r.plan_name in PLANS), ("plan_description", at_most(r.plan_description, 500))])
        assert got[r.plan_id]["errors"] == expected


def test_scenarios(spark, tables):
    got = by_key(reports.validate_scenarios(spark, tables), "scenario_id")
    for r in read(tables, "scenarios").itertuples():
        sex = r.sex.strip().upper() if r.sex is not None else None
        sex = {"M": "MASCULINO", "F": "FEMENINO"}.get(sex, sex)
        level = "I" if r.facility_level is None else r.facility_level.strip().upper()
        checks = [
            ("year", r.year is not None and 2020 <= r.year <= 2030),
            ("month", r.month is not None and 1 <= r.month <= 12),
            ("region", length_between(r.region, 3, 100)),
            ("age_group", present(r.age_group)),
            ("sex", sex in SEXES),
            ("facility_level", level in {"I", "II", "III"}),
            ("plan_name", present(r.plan_name)),
        ]
        row = got[r.scenario_id]
        assert row["errors"] == errors_of(checks)
        assert row["sex"] == (sex if sex in SEXES else None)
        assert row["facility_level"] == (level if level in {"I", "II", "III"} else None)
        assert row["service_category"] == ("GENERAL" if r.service_category is None else r.service_category)
