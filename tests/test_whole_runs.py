"""Writing jobs that cover several steps: reruns, ledgers, hand-built expectations."""

from __future__ import annotations

import tempfile
from popsift.operators import dedup as dd
from popsift.plans import dedup


def test_funnel_of_split_groups_equals_the_default(spark, odd_dir):
    candidates = dd.deduplicate(dedup.master(spark, odd_dir))["candidates"]
    whole, split = dd.dedup_funnel(candidates), dd.dedup_funnel(candidates, split_households=1)
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0
