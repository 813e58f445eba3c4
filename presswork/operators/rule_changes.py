"""What a change of site rules would do to extraction, before anyone adopts it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.batches import few_pages
from presswork.functions.html import parse_html
from presswork.functions.rules import RuleBook
from presswork.functions.urls import authority
from presswork.operators.articles import ARTICLE_FIELDS, extract_fields
from presswork.session import ensure_python_path

CHANGE_OUT = "url string, old_rule_id string, new_rule_id string, changed array<string>, lost array<string>, gained array<string>"


def match_class_parts(site_rules: DataFrame) -> DataFrame:
    """``site_rules`` whose article rules look for a class inside the ``class`` attribute, not for the whole attribute."""
    loose = F.transform("fields", lambda f: f.withField("path", F.regexp_replace(f["path"], r"\[@class='([^']*)'\]", "[contains(@class,'$1')]")))
    return site_rules.withColumn("fields", F.when(F.col("kind") == "article", loose).otherwise(F.col("fields")))


def compare_rules(snapshots: DataFrame, old: RuleBook, new: RuleBook) -> DataFrame:
    """One row per page (``url, html``) that either rule book covers, with the fields that change.

    Each page is parsed once and both rules are applied to the same tree.
    ``changed`` names the fields whose values differ, ``lost`` those with a
    value only under ``old``, ``gained`` those with one only under ``new``. A
    page without images, or without a rule, has no value there.
    """
    books = {"old": old, "new": new}
    by_id = {side: book.by_id() for side, book in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_pages(batches):
            rows = []
            for page in batch.to_pylist():
                root = parse_html(page["html"])
                ids, values = [], []
                for side, book in books.items():
                    rule = by_id[side].get(page[side])
                    found = rule and extract_fields(root, page["html"], page["url"], rule, book)
                    ids.append(rule.rule_id if found else None)
                    values.append({f: found[f] if found and found[f] != [] else None for f in ARTICLE_FIELDS})
                if ids == [None, None]:
                    continue
                before, after = values
                changed = [f for f in ARTICLE_FIELDS if before[f] != after[f]]
                rows.append((page["url"], *ids, changed, [f for f in changed if after[f] is None], [f for f in changed if before[f] is None]))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.string()] * 3 + [pa.list_(pa.string())] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["url", "old_rule_id", "new_rule_id", "changed", "lost", "gained"])

    ensure_python_path(snapshots.sparkSession)
    host = authority(F.col("url"))
    routed = snapshots.select("url", "html", *[book.route(F.col("url"), host).alias(side) for side, book in books.items()])
    return routed.where("old is not null or new is not null").mapInArrow(run, CHANGE_OUT)
