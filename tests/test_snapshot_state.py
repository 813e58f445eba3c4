"""Snapshot state kept across chunks of fetches equals the state of all fetches at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from presswork.operators import pages as pg
from presswork.sources.tables import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_folded_over_chunks_equals_state_of_all(spark, folder, small_dir):
    data = os.path.join(os.path.dirname(small_dir), folder)
    pages = Tables(spark, data).crawl_pages
    cuts = sorted(r["page_id"] for r in pages.select("page_id").collect())
    bounds = [cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]]
    chunks = [
        pages.where(F.col("page_id") < bounds[0]),
        pages.where((F.col("page_id") >= bounds[0]) & (F.col("page_id") < bounds[1])),
        pages.where(F.col("page_id") >= bounds[1]),
    ]
    state = None
    for chunk in chunks:
        state = pg.snapshot_state(chunk, prior=state)
    whole = pg.snapshot_state(pages)
    assert rows(state) == rows(whole)
    # URLs whose fetches all failed keep their count and have no snapshot.
    assert rows(whole.where(F.col("page_id").isNotNull())) == rows(pg.snapshot_ids(pages))
