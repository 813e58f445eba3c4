"""Link discovery over paginated listing pages.

The only Python step is ``listing_pass``: each listing page is parsed once,
in Arrow batches, into its entries and its next-page link. Everything after
it (resolution aside) is built-in DataFrame work:

* the pagination walk uses pointer doubling: about ``log2`` of the longest
  seed path in rounds, each one self-join of the next-link graph and one
  join of the pages reached so far, instead of one job per page of depth;
* discovery numbering is a global dense numbering without a one-task window;
* per-section cut-offs are one row per seed, joined back to the entries
  (broadcast when measured small), so a section holding a third of all
  entries is never a single shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions.batches import few_pages
from presswork.functions.html import parse_html
from presswork.functions.numbering import number_rows
from presswork.functions.rules import RuleBook, apply_field, listing_rows, matches
from presswork.functions.urls import authority, host, link_key, resolve, strip_unicode
from presswork.session import cut_lineage, cut_lineage_counted, ensure_python_path

ENTRY = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("date_text", T.StringType()),
    ]
)
LISTING_OUT = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
        T.StructField("next_raw", T.StringType()),
    ]
)


def _parse_listings(rules: RuleBook, carry: tuple[str, ...] = ()):
    def run(batches):
        import pyarrow as pa

        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("url", pa.string()),
                (
                    "entries",
                    pa.list_(
                        pa.struct(
                            [("pos", pa.int32()), ("href", pa.string()), ("title", pa.string()), ("date_text", pa.string())]
                        )
                    ),
                ),
                ("next_raw", pa.string()),
            ]
        )
        for batch in few_pages(batches):
            ids = batch.column("page_id").to_pylist()
            urls = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            out_entries, out_next = [], []
            for url, html in zip(urls, htmls):
                root = parse_html(html or "")
                rule = rules.listing_of(url) or rules.listing
                rows = listing_rows(root, rule, url)
                entries = []
                link_f, title_f, date_f = (rule.field_for(n, url) for n in ("link", "title", "date"))
                for pos, row in enumerate(rows, 1):
                    entries.append(
                        {
                            "pos": pos,
                            "href": apply_field(row, html, link_f, trim=False),
                            "title": apply_field(row, html, title_f, trim=False),
                            "date_text": apply_field(row, html, date_f, trim=False),
                        }
                    )
                out_entries.append(entries)
                next_f = rule.field_for("next", url)
                found = matches(root, html, next_f) if next_f is not None else []
                pick = next_f.pick if next_f is not None and next_f.pick is not None else 0
                out_next.append(found[pick] if 0 <= pick < len(found) else None)
            out = pa.RecordBatch.from_pydict(
                {"page_id": ids, "url": urls, "entries": out_entries, "next_raw": out_next}, schema=schema
            )
            if carry:
                out = pa.RecordBatch.from_arrays(
                    out.columns + [batch.column(c) for c in carry],
                    names=out.schema.names + list(carry),
                )
            yield out

    return run


def listing_pages(snapshots: DataFrame, rules: RuleBook) -> DataFrame:
    """Snapshots on a listing-rule host (exact authority)."""
    hosts = rules.listing_hosts()
    return snapshots.where(authority(F.col("url")).isin(hosts))


def listing_pass(pages: DataFrame, rules: RuleBook, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse listing pages once: ``(page_id, url, entries, next_raw)`` plus the ``carry`` columns.

    ``entries`` holds ``(pos, href, title, date_text)`` per list item in
    document order; ``next_raw`` is the first match of the next path. Each
    page is read by the listing rule of its host.
    Carried columns pass through unchanged, which lets a stream keep a
    page's fetch time without joining the stream to itself.
    """
    if rules.listing is None:
        raise ValueError("site_rules has no listing rule")
    ensure_python_path(pages.sparkSession)
    out = T.StructType(LISTING_OUT.fields + [pages.schema[c] for c in carry])
    return pages.select("page_id", "url", "html", *carry).mapInArrow(_parse_listings(rules, tuple(carry)), out)


def entries(parsed: DataFrame) -> DataFrame:
    """One row per listing entry: ``(url, page_id, pos, href, title, date_text)``."""
    return parsed.select("url", "page_id", F.explode("entries").alias("e")).select(
        "url", "page_id", "e.pos", "e.href", "e.title", "e.date_text"
    )


def next_links(parsed: DataFrame) -> DataFrame:
    """``(url, next_url)`` per listing page; null ends a chain (absent, empty or ``javascript``)."""
    raw = strip_unicode(F.col("next_raw"))
    ends = raw.isNull() | (raw == "") | F.lower(raw).contains("javascript")
    return parsed.select("url", F.when(~ends, resolve(F.col("url"), raw)).alias("next_url"))


def resolve_links(entry_rows: DataFrame) -> DataFrame:
    """Add ``link``: the entry's href made absolute against its listing page."""
    return entry_rows.withColumn("link", resolve(F.col("url"), F.col("href")))


def walk_pagination(
    seeds: DataFrame, snapshot_urls: DataFrame, links: DataFrame, max_depth: int | None = 1000
) -> DataFrame:
    """Every page reachable from each seed by next links: ``(section_no, source, block_type, url, depth)``.

    A step is followed when its target has a snapshot and the depth stays
    within ``max_depth`` (None: any depth); a page already on the seed's path ends the walk.
    Each page has at most one next link, so a seed's walk is a path that may
    end in a cycle, and a page's depth is the first time the path reaches it.

    Pointer doubling, interleaved with the walk: after round ``k``,
    ``reached`` holds every page at distance below ``2**k`` from each seed,
    at its first-visit depth, and ``jump`` maps a page to the page ``2**k``
    steps on. Shifting ``reached`` by ``jump`` adds the pages at distances
    ``2**k .. 2**(k+1) - 1``; the path from a page is fixed, so whatever a
    later visit of a page reaches, its first visit reaches sooner, and only
    first visits need to be shifted. When a round adds no page, every path
    has ended or closed a cycle, and the walk stops. The number of rounds is
    the log of the longest path from a seed, not of the whole graph, and
    each round is two joins whose inputs are written out, so plans stay
    small.
    """
    max_depth = 2**31 - 1 if max_depth is None else max_depth
    targets = snapshot_urls.select(F.col("url").alias("dst")).distinct()
    edges = links.where(F.col("next_url").isNotNull()).select(F.col("url").alias("src"), F.col("next_url").alias("dst"))
    jump = cut_lineage(edges.join(targets, "dst", "left_semi"))
    seed_cols = ["section_no", "source", "block_type"]
    starts = seeds.join(
        snapshot_urls.select(F.col("url").alias("start_url")).distinct(), "start_url", "left_semi"
    ).select(*seed_cols, F.col("start_url").alias("url"), F.lit(0).alias("depth"))
    reached, n_reached = cut_lineage_counted(starts.dropDuplicates([*seed_cols, "url"]))
    size = 1
    while size <= max_depth and n_reached > 0:
        hop = jump.select(F.col("src").alias("url"), F.col("dst").alias("_dst"))
        shifted = (
            reached.join(hop, "url")
            .where(F.col("depth") + size <= max_depth)
            .select(*seed_cols, F.col("_dst").alias("url"), (F.col("depth") + size).alias("depth"))
        )
        # Pages already reached keep their depth: every shifted depth is larger.
        grown, n_grown = cut_lineage_counted(
            reached.unionByName(shifted).groupBy(*seed_cols, "url").agg(F.min("depth").alias("depth"))
        )
        reached = grown
        if n_grown == n_reached:
            break
        n_reached = n_grown
        size *= 2
        if size <= max_depth:
            a, b = jump.alias("a"), jump.alias("b")
            jump = cut_lineage(
                a.join(b, F.col("a.dst") == F.col("b.src")).select(
                    F.col("a.src").alias("src"), F.col("b.dst").alias("dst")
                )
            )
    return reached.select(*seed_cols, "url", F.col("depth").cast("int").alias("depth"))


def number_entries(walked: DataFrame, entry_rows: DataFrame) -> DataFrame:
    """Entries of walked pages, numbered from 1 by ``(source, section_no, depth, pos)``.

    A page walked from two seeds is numbered under each; entries without a
    link still take a number.
    """
    rows = walked.join(entry_rows.drop("page_id"), "url")
    return number_rows(rows, ["source", "section_no", "depth", "pos"], "index")


def allowed_hosts(links: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``host`` and ``allowed`` (host is an allowed domain or one of its subdomains).

    Each host is expanded into its dot-suffixes (``a.b.c``, ``b.c``, ``c``)
    and checked against the rule table's domains, read once as configuration.
    """
    domains = rules.allowed_domains()
    h = host(F.col("link"))
    labels = F.split(h, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels), F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    domain_array = F.array(*[F.lit(d) for d in domains]) if domains else F.array().cast("array<string>")
    allowed = F.coalesce(F.arrays_overlap(suffixes, domain_array), F.lit(False))
    return links.withColumn("host", h).withColumn("allowed", F.when(h.isNull(), F.lit(False)).otherwise(allowed))


def route_links(links: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``rule_id``: the first rule whose ``url_contains`` is in the link, else the exact authority's rule."""
    return links.withColumn("rule_id", rules.route(F.col("link"), authority(F.col("link"))))


def seen_articles(seen: DataFrame) -> DataFrame:
    """Distinct ``(source, url)`` of stored article URLs."""
    return seen.where(F.col("kind") == "article").select("source", "url").distinct()


def filter_unseen(numbered: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop entries whose link is stored for the seed's source (exact string)."""
    known = seen.where(F.col("kind") == "article").select("source", F.col("url").alias("link"))
    return numbered.join(known, ["source", "link"], "left_anti")


def dedupe_links(numbered: DataFrame) -> DataFrame:
    """One row per equivalent link: the lowest-index entry's link and index, and how many entries share it.

    A partial aggregate: repeats of one popular link are combined map-side.
    """
    keyed = numbered.where(F.col("link").isNotNull()).withColumn("link_key", link_key(F.col("link")))
    return keyed.groupBy("link_key").agg(
        F.min_by(F.struct("index", "link"), "index").alias("_first"),
        F.count(F.lit(1)).alias("n_entries"),
    ).select("link_key", F.col("_first.link").alias("link"), F.col("_first.index").alias("index"), "n_entries")


def incremental_cutoff(numbered: DataFrame, seen: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep each section's entries down to the first page holding a stored link.

    Every entry of that page is kept, seen ones included; with no stored
    link, or with ``enabled=False``, every entry is kept. Adds ``seen``.
    """
    return cutoff_flags(numbered, seen, enabled).where("kept").drop("kept")


def cutoff_flags(numbered: DataFrame, seen: DataFrame, enabled: bool = True) -> DataFrame:
    """All entries with ``seen``, whether their link is stored, and ``kept``, whether the cut-off keeps them.
    """
    known = seen_articles(seen).select("source", F.col("url").alias("link"), F.lit(True).alias("seen"))
    flagged = numbered.join(known, ["source", "link"], "left").withColumn(
        "seen", F.coalesce(F.col("seen"), F.lit(False))
    )
    if not enabled:
        return flagged.withColumn("kept", F.lit(True))
    # One row per section: Spark broadcasts it when it measures it small (a
    # section table is configuration); otherwise AQE splits a hot section's
    # entries across tasks in the shuffle join.
    cuts = flagged.groupBy("section_no").agg(F.min(F.when(F.col("seen"), F.col("depth"))).alias("_cut"))
    kept = F.col("_cut").isNull() | (F.col("depth") <= F.col("_cut"))
    return flagged.join(cuts, "section_no").withColumn("kept", kept).drop("_cut")


def snapshot_changes(parsed_fetches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per fetch of a start page: entry count and links not shown by any earlier fetch of its URL.

    Each link's first fetch is found with a partial ``min`` per ``(url, link)``,
    so a start page fetched thousands of times is never one window partition.
    """
    stamps = fetches.select("page_id", "fetched_at")
    rows = resolve_links(entries(parsed_fetches).join(stamps, "page_id"))
    order = F.struct("fetched_at", "page_id")
    firsts = (
        rows.where(F.col("link").isNotNull())
        .groupBy("url", "link")
        .agg(F.min(order).alias("_first"))
        .groupBy(F.col("_first.page_id").alias("page_id"))
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    counts = parsed_fetches.join(stamps, "page_id").select(
        "page_id", "url", "fetched_at", F.size("entries").cast("long").alias("n_entries")
    )
    return counts.join(firsts, "page_id", "left").select(
        "page_id", "url", "fetched_at", "n_entries", F.coalesce(F.col("n_new"), F.lit(0)).cast("long").alias("n_new")
    )


__all__ = [
    "allowed_hosts",
    "cutoff_flags",
    "dedupe_links",
    "entries",
    "filter_unseen",
    "incremental_cutoff",
    "listing_pages",
    "listing_pass",
    "next_links",
    "number_entries",
    "resolve_links",
    "route_links",
    "snapshot_changes",
    "walk_pagination",
]
