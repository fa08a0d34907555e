"""Feed-quality views checked by brute force on the landed tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from topuplens.plans import tables as tb


def _exact_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_latency_quantiles_match_exact_ranks(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    groups = defaultdict(list)
    for r in tb.named_topic_facts(spark, sf_dir).where("is_success").select("day", "province", "latency_ms").collect():
        groups[(r.day, r.province)].append(r.latency_ms)
    got = {(r.day, r.province): (r.success, r.p50_ms, r.p95_ms) for r in tb.latency_quantiles(spark, sf_dir).collect()}
    want = {
        key: (len(v), _exact_quantile(v, 0.5), _exact_quantile(v, 0.95)) for key, v in groups.items()
    }
    assert got == want
