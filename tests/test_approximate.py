"""Sketch-based reports stay within their stated error against exact counts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from carecount.plans import reports


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_region_facility_counts(spark, tables):
    visits = pd.read_parquet(os.path.join(tables, "visits.parquet"))
    got = reports.approx_visits_by_region(spark, tables).toPandas()
    assert len(got) == visits.region.nunique(dropna=False)
    for row in got.itertuples():
        group = visits[visits.region.isna()] if row.region is None else visits[visits.region == row.region]
        exact = group.facility_id.nunique()
        assert row.total_visits == int(group.visit_count.sum())
        if exact <= 100:
            assert row.approx_facility_count == exact
        else:
            assert abs(row.approx_facility_count - exact) <= 0.05 * exact


def test_median_rank(spark, tables):
    visits = pd.read_parquet(os.path.join(tables, "visits.parquet"))
    for row in reports.approx_median_visit_count(spark, tables).toPandas().itertuples():
        values = np.sort(visits[(visits.service_id == row.service_id) & visits.visit_count.notna()].visit_count.to_numpy())
        assert row.rows == len(values)
        if len(values) == 0:
            assert pd.isna(row.approx_median)
            continue
        tolerance = max(1, 0.01 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == row.approx_median]
        assert any(abs(k - len(values) / 2) <= tolerance for k in ranks)
