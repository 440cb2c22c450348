"""Fact-to-dimension joins and their broadcast policy.

Dimension tables are small next to the facts, and a broadcast hash join
avoids shuffling the facts (where one facility can hold a tenth of all
rows). A broadcast hint is given only for tables whose size is fixed by the
data model (the five plans, the service list, one-row aggregates). A
dimension that grows with the data (facilities) gets no hint: Spark's
planner broadcasts it only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans
from the real shuffle sizes, splitting skewed partitions when it does fall
back to a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small(dim: DataFrame, fixed_size: bool = True) -> DataFrame:
    """``dim`` with a broadcast hint when its size is fixed, else unchanged."""
    return F.broadcast(dim) if fixed_size else dim


def lookup(fact: DataFrame, dim: DataFrame, on, how: str = "inner", fixed_size: bool = False) -> DataFrame:
    """Join ``fact`` to ``dim``; broadcast is forced only for fixed-size tables."""
    return fact.join(small(dim, fixed_size), on, how)
