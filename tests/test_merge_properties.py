"""Properties of the keyed merge: replay changes nothing, batch cuts do not matter,
and the streaming merge, stopped and restarted, equals the batch merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from presswork.plans import merge_jobs as mj
from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS, Tables
from presswork.streaming import jobs as sj

RUN_TIME = 1_718_000_000


def state(store: CmsStore):
    result = sorted(tuple(r) for r in mj.store_result(store).collect())
    bodies = sorted(tuple(r) for r in store.read("bodies").collect())
    postings = sorted(tuple(r)[:2] + tuple(r)[3:] for r in store.read("tag_postings").collect())
    seen = sorted(set(tuple(r) for r in store.read("seen").collect()))
    tags = sorted(tuple(r) for r in store.read("tags").collect())
    return result, bodies, postings, seen, tags


def posting_lists(store: CmsStore):
    """Each tag's archive ids in index order; write_seq values may differ between runs, their order may not."""
    rows = store.read("tag_postings").collect()
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["tag_id"], r["write_seq"], r["pos"])):
        out.setdefault(r["tag_id"], []).append(r["archive_id"])
    return out


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def new_store(spark, tables, name):
    return CmsStore(spark, run_folder(spark, name), mj._base_state(tables))


def test_replaying_a_batch_changes_nothing(spark, tables):
    store = new_store(spark, tables, "replay")
    assert mj.merge_batch(store, 0, tables.feed_records, tables.channels, RUN_TIME)
    before = state(store)
    assert not mj.merge_batch(store, 0, tables.feed_records, tables.channels, RUN_TIME)
    # The same records again under a new batch id add nothing either.
    mj.merge_batch(store, 1, tables.feed_records, tables.channels, RUN_TIME)
    assert state(store) == before


def test_consecutive_seq_batches_equal_one_batch(spark, tables):
    whole = new_store(spark, tables, "whole")
    mj.merge_batch(whole, 0, tables.feed_records, tables.channels, RUN_TIME)
    cut = new_store(spark, tables, "cut")
    seqs = sorted(r["seq"] for r in tables.feed_records.select("seq").distinct().collect())
    edges = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    parts = [
        tables.feed_records.where(F.col("seq") < edges[0]),
        tables.feed_records.where((F.col("seq") >= edges[0]) & (F.col("seq") < edges[1])),
        tables.feed_records.where(F.col("seq") >= edges[1]),
    ]
    for i, part in enumerate(parts):
        mj.merge_batch(cut, i, part, tables.channels, RUN_TIME)
    a, b = state(whole), state(cut)
    assert a[0] == b[0] and a[1] == b[1] and a[3] == b[3] and a[4] == b[4]
    assert posting_lists(whole) == posting_lists(cut)


def test_half_written_batch_is_invisible_and_rerun_completes(spark, tables):
    store = new_store(spark, tables, "crash")
    deltas = mj.merge_deltas(store, tables.feed_records, tables.channels, RUN_TIME)
    # Write one table's delta the way a commit would, then stop before the marker.
    deltas["archives"].write.parquet(f"{store.root}/archives/batch=0")
    assert store.committed() == []
    assert store.read("archives").count() == tables.cms_archives.count()
    assert mj.merge_batch(store, 0, tables.feed_records, tables.channels, RUN_TIME)
    expected = new_store(spark, tables, "crash-ref")
    mj.merge_batch(expected, 0, tables.feed_records, tables.channels, RUN_TIME)
    assert state(store)[0] == state(expected)[0]


def land(feed, folder: str, cuts: list[int]) -> list[str]:
    """Write feed rows into one file per seq range, in seq order; returns the files' folders."""
    folders = []
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = feed
        if bounds[i] is not None:
            part = part.where(F.col("seq") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("seq") < bounds[i + 1])
        out = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(out)
        folders.append(out)
    return folders


def test_stream_merge_with_restart_equals_batch_merge(spark, tables, tmp_path):
    feed = tables.feed_records
    seqs = sorted(r["seq"] for r in feed.select("seq").distinct().collect())
    staged = land(feed, str(tmp_path / "staged"), [seqs[len(seqs) // 4], seqs[len(seqs) // 2], seqs[3 * len(seqs) // 4]])
    landing = tmp_path / "landing"
    landing.mkdir()

    def arrive(folder):
        # Move one staged file into the landing folder, as an upstream writer would publish it.
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), landing / f"{os.path.basename(folder)}-{name}")

    store = new_store(spark, tables, "stream")
    checkpoint = str(tmp_path / "checkpoint")

    def run_once():
        stream = spark.readStream.schema(SCHEMAS["feed_records"]).option("maxFilesPerTrigger", 1).parquet(str(landing))
        sj.start_feed_merge(stream, tables.channels, store, checkpoint, available_now=True).awaitTermination()

    arrive(staged[0])
    arrive(staged[1])
    run_once()
    first = len(store.committed())
    assert first == 2
    arrive(staged[2])
    arrive(staged[3])
    run_once()  # resumes from the checkpoint: only the new files are merged
    assert len(store.committed()) == 4

    batch = mj.merge_feed_records(spark, tables.data_dir, run_time=RUN_TIME).drop("is_new")
    assert sorted(tuple(r) for r in mj.store_result(store).collect()) == sorted(tuple(r) for r in batch.collect())
