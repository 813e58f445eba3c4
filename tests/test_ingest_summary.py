"""The run summary agrees with the jobs that compute each step on their own."""

from __future__ import annotations

from pyspark.sql import functions as F

from presswork.plans import discovery_jobs as dj
from presswork.plans import ingest_jobs as ij
from presswork.sources.tables import Tables

RUN_TIME = 1_700_000_000


def test_summary_counts_match_the_step_jobs(spark, small_dir):
    summary = ij.ingest_run_summary(spark, small_dir, run_time=RUN_TIME).collect()
    counts = {r["step"]: r["n"] for r in summary}
    assert [r["step_no"] for r in summary if r["step_no"] < 19] == list(range(1, 19))
    t = Tables(spark, small_dir)
    assert counts["fetches read"] == t.crawl_pages.count()
    assert counts["current pages"] == dj.latest_page_snapshots(spark, small_dir).count()
    assert counts["listing pages walked"] == dj.walk_pagination(spark, small_dir).count()
    assert counts["entries found"] == dj.number_entries(spark, small_dir).count()
    assert counts["entries kept by the cut-off"] == dj.incremental_cutoff(spark, small_dir).count()
    assert counts["new article links"] == ij.discover_new_links(spark, small_dir).count()
    after = ij.ingest_articles_batch(spark, small_dir, run_time=RUN_TIME)
    inserted = after.join(t.cms_archives.select("id"), "id", "left_anti")
    assert counts["archives inserted"] == inserted.count()
    stored_bodies = after.where(F.col("has_body")).count() - t.cms_archives.join(
        t.cms_bodies.select("id").distinct(), "id", "left_semi"
    ).count()
    assert counts["bodies inserted"] == stored_bodies
    # Every step is a count, and the cut-off and the seen filter only remove entries.
    assert all(n >= 0 for n in counts.values())
    assert counts["entries with a link"] >= counts["entries kept by the cut-off"] >= counts["entries not yet stored"]
    assert any(step.startswith("rejected ") for step in counts)
