"""Extraction rules learned from a site's pages, for sites that nobody has written a rule for.

An article's text stands in paragraphs that share a parent. That parent has
the same class or id on all pages of a site's template, while its text
differs from page to page; menus and footers have the first but not the
second. So each page is parsed once and votes for the elements that hold
its paragraphs, and a site's rule takes the place with most varying text.
Parts of a site with a template of their own, by the first folder of their
URLs, get a field of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions.batches import few_pages
from presswork.functions.html import Element, Text, parse_html, text_of
from presswork.functions.urls import authority
from presswork.session import ensure_python_path
from presswork.sources.tables import FIELD_RULE, SCHEMAS

#: Pages that a folder of a site must have for a field of its own.
LEAST_PAGES = 5


def paragraph_holders(root: Element) -> list[tuple[str, int, str]]:
    """``(path, characters, digest)`` of each element whose own paragraphs hold text and that its path finds first."""
    firsts: dict[str, Element] = {}
    for el in root.descendants():
        if isinstance(el, Element):
            name = next((n for n in ("class", "id") if el.attrs.get(n)), None)
            if name and not set("'[]") & set(el.attrs[name]):
                firsts.setdefault(f"//{el.tag}[@{name}='{el.attrs[name]}']", el)
    out = []
    for path, el in firsts.items():
        own = [text_of(c) for c in el.children if isinstance(c, Text) or c.tag == "p"]
        text = " ".join(" ".join(own).split())
        if text:
            out.append((path, len(text), md5(text.encode("utf-8", "replace")).hexdigest()))
    return out


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_pages(batches):
        rows = [(host, folder, *found) for host, folder, html in zip(*(batch.column(c).to_pylist() for c in ("host", "folder", "html")), strict=True) for found in paragraph_holders(parse_html(html))]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "folder", "path", "size", "digest"])


def _best(votes: DataFrame, *keys: str) -> DataFrame:
    """The place with most varying text for each of ``keys``, and how many pages have it."""
    found = votes.groupBy(*keys, "path").agg(F.sum("size").alias("size"), F.sum("n").alias("n"), F.count_distinct("digest").alias("texts"))
    # one text on all pages counts for nothing
    score = F.col("size") * F.when(F.col("n") > 1, (F.col("texts") - 1) / (F.col("n") - 1)).otherwise(1.0)
    return found.groupBy(*keys).agg(F.max(F.struct(score.alias("score"), "path", "n")).alias("b")).select(*keys, "b.path", "b.n").where("b.score > 0")


def _fields(path: Column, folder: Column) -> Column:
    """The body and image fields for one place."""

    def field(name: str, mode: str, where: Column) -> Column:
        given = {"name": F.lit(name), "path": where, "mode": F.lit(mode), "when_url_contains": folder}
        return F.struct(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FIELD_RULE.fields])

    return F.array(field("body", "outer_html", path), field("images", "attribute", F.concat(path, F.lit("//img/@src"))))


def learn_site_rules(pages: DataFrame) -> DataFrame:
    """One article rule per site, shaped like ``site_rules``, learned from article pages (``url, html``).

    Sites are told apart by the authority of their URLs. A site whose pages
    hold no varying text gets no rule.
    """
    ensure_python_path(pages.sparkSession)
    folder = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*/[^/?#]+/)", 1)
    known = pages.select(authority(F.col("url")).alias("host"), folder.alias("folder"), "html").where("host is not null")
    # equal texts of one place are added up before they meet, so that a site with many pages costs little
    votes = known.mapInArrow(_vote, "host string, folder string, path string, size long, digest string")
    votes = votes.groupBy("host", "folder", "path", "digest").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    whole = _best(votes, "host").select("host", F.col("path").alias("usual"))
    parts = _best(votes.where("folder <> ''"), "host", "folder").where(F.col("n") >= LEAST_PAGES)
    special = parts.join(whole, "host").where("path <> usual").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("folder", "path"))).alias("parts"))
    own = F.flatten(F.transform(F.coalesce("parts", F.array()), lambda p: _fields(p["path"], p["folder"])))
    rule = {
        "rule_id": F.concat(F.lit("learned:"), F.col("host")),
        "kind": F.lit("article"),
        "hosts": F.array("host"),
        "time_format": F.lit("yyyy-M-d"),
        "fields": F.concat(own, _fields(F.col("usual"), F.lit(None).cast("string"))),
    }
    return whole.join(special, "host", "left").select(*[rule.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["site_rules"].fields])
