"""Jobs without reference SQL against plain-Python brute force on small tables."""

from __future__ import annotations

import csv
import math
import os

import duckdb
import numpy as np
import pandas as pd
from touchline.plans import reconcile
from touchline.sources import tables


def _num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return float(v)


def test_team_metrics_unpivot_matches_pandas_melt(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "raw_teams.parquet")).drop_duplicates(["competition", "team"])
    metrics = [c for c in pdf.columns if f"{c}_against" in pdf.columns]
    want = sorted((r["competition"], r["team"], m, _num(r[m]), _num(r[f"{m}_against"]))
                  for _, r in pdf.iterrows() for m in metrics)
    got = sorted(tuple(r) for r in reconcile.team_metrics_unpivot(tables.raw_teams(spark, odd_dir)).collect())
    assert len(metrics) == 67
    assert got == want
