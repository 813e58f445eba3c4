"""The stored seen set: appends only what is new, and is never shuffled by a lookup."""

from __future__ import annotations

from presswork.plans import merge_jobs as mj
from presswork.session import run_folder
from presswork.sources.seen import SeenSet
from presswork.sources.tables import SCHEMAS


def urls(spark, *names, kind="article"):
    return spark.createDataFrame([("s", kind, name) for name in names], SCHEMAS["seen_urls"])


def test_only_new_rows_are_written(spark):
    root = run_folder(spark, "seen")
    seen = SeenSet(spark, root, buckets=4)
    seen.add(urls(spark, "a", "b", "b"))
    before = set(seen.read().inputFiles())
    seen.add(urls(spark, "b", "c"))
    assert sorted(r.url for r in seen.read().collect()) == ["a", "b", "c"]
    added = set(seen.read().inputFiles()) - before
    assert before < before | added and spark.read.parquet(*added).count() == 1
    assert [r.url for r in SeenSet(spark, root, buckets=4).unseen(urls(spark, "c", "d")).collect()] == ["d"]
    assert seen.unseen(urls(spark, "a", kind="image")).count() == 1


def test_a_lookup_leaves_the_set_where_it_lies(spark):
    seen = SeenSet(spark, run_folder(spark, "seen"), buckets=8)
    seen.add(urls(spark, *map(str, range(500))))
    found = seen.unseen(urls(spark, *map(str, range(400, 600))).hint("merge"))
    assert found.count() == 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    links, _, stored = plan.partition("LocalTableScan") if "LocalTableScan" in plan else plan.partition("ExistingRDD")
    assert "Exchange" in links and "Exchange" not in stored


def test_recorded_urls_stay_when_recorded_again(spark, small_dir):
    root = run_folder(spark, "recorded")
    first = mj.record_seen(spark, small_dir, root)
    n = first.count()
    assert n == first.distinct().count()
    assert mj.record_seen(spark, small_dir, root).count() == n
