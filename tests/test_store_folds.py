"""A store whose batches are folded reads like one whose batches aren't, from fewer files."""

from __future__ import annotations

from presswork.session import run_folder
from presswork.sources.store import CmsStore
from presswork.sources.tables import SCHEMAS


def archive(spark, *rows):
    """Made-up archives by id and access level."""
    names = SCHEMAS["cms_archives"].names
    return spark.createDataFrame([tuple({"id": i, "power": p}.get(n) for n in names) for i, p in rows], SCHEMAS["cms_archives"])


def test_folded_batches_read_the_same(spark):
    base = {"archives": archive(spark, (1, "student"), (2, "all"))}
    folded, plain = (CmsStore(spark, run_folder(spark, name), base, fold_every=every) for name, every in (("folded", 2), ("plain", 99)))
    for batch in range(5):
        deltas = {"archives": archive(spark, (1, f"level {batch}"), (10 + batch, "all"))}
        if batch != 3:
            deltas["seen"] = spark.createDataFrame([("s", "article", f"u{batch}")], SCHEMAS["seen_urls"])
        assert folded.commit(batch, deltas) and plain.commit(batch, deltas)
    for table in ("archives", "seen"):
        for upto in (None, 4, 2, 1, 0, -1):
            assert sorted(map(tuple, folded.read(table, upto).collect()), key=str) == sorted(map(tuple, plain.read(table, upto).collect()), key=str)
        assert folded.read_batch(table, 2).count() == plain.read_batch(table, 2).count()
    assert len({f.rsplit("/", 2)[1] for f in folded.read("seen").inputFiles()}) == 2  # one folded part and the last batch
    assert len({f.rsplit("/", 2)[1] for f in plain.read("seen").inputFiles()}) == 4
