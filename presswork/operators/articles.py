"""Article extraction: routed pages through their site rule, then into CMS records.

``article_pass`` parses each routed snapshot once, in Arrow batches, and
applies its rule: the candidate lists of the date and author fields, their
cleaned values, the body's outer HTML and every image link. The rule table
travels with the closure as configuration; pages never shuffle for it.
Joining an article to the listing entry that found it, date parsing and the
record defaults are built-in DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.functions.batches import few_pages
from presswork.functions.dates import parse_epoch
from presswork.functions.html import Element, parse_html
from presswork.functions.rules import RuleBook, SiteRule, apply_field, listing_rows, matches
from presswork.functions.urls import authority
from presswork.session import ensure_python_path

ARTICLE_OUT = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("date_candidates", T.ArrayType(T.StringType())),
        T.StructField("author_candidates", T.ArrayType(T.StringType())),
        T.StructField("date_text", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body_html", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
    ]
)


#: What a page's rule gives, in the order that reports name it.
ARTICLE_FIELDS = ("date_text", "author", "body_html", "images")


def extract_fields(root: Element, html: str, url: str, rule: SiteRule | None, rules: RuleBook) -> dict[str, object] | None:
    """The ``ARTICLE_FIELDS`` of one parsed page by its rule; None for a listing page, which has list items but no body."""
    fields = {name: rule.field_for(name, url) if rule else None for name in ("date", "author", "body", "images")}
    bodies = matches(root, html, fields["body"]) if fields["body"] else []
    if not bodies and listing_rows(root, rules.listing_of(url), url):
        return None
    return {
        "date_text": apply_field(root, html, fields["date"], trim=True),
        "author": apply_field(root, html, fields["author"], trim=True),
        "body_html": bodies[0] if bodies else None,
        "images": matches(root, html, fields["images"]) if fields["images"] else [],
    }


def _parse_articles(rules: RuleBook, carry: tuple[str, ...] = ()):
    by_id = rules.by_id()

    def run(batches):
        import pyarrow as pa

        names = [f.name for f in ARTICLE_OUT.fields]
        schema = pa.schema(
            [
                ("url", pa.string()),
                ("rule_id", pa.string()),
                ("date_candidates", pa.list_(pa.string())),
                ("author_candidates", pa.list_(pa.string())),
                ("date_text", pa.string()),
                ("author", pa.string()),
                ("body_html", pa.string()),
                ("images", pa.list_(pa.string())),
            ]
        )
        for batch in few_pages(batches):
            cols = {n: [] for n in names}
            kept = []
            for row, (url, rule_id, html) in enumerate(
                zip(
                    batch.column("url").to_pylist(),
                    batch.column("rule_id").to_pylist(),
                    batch.column("html").to_pylist(),
                )
            ):
                html = html or ""
                root = parse_html(html)
                rule = by_id.get(rule_id)
                found = extract_fields(root, html, url, rule, rules)
                if found is None:
                    continue
                kept.append(row)
                cols["url"].append(url)
                cols["rule_id"].append(rule_id)
                for name in ("date", "author"):
                    field = rule.field_for(name, url) if rule else None
                    cols[f"{name}_candidates"].append(matches(root, html, field) if field else [])
                for name, value in found.items():
                    cols[name].append(value)
            out = pa.RecordBatch.from_pydict(cols, schema=schema)
            carried = [batch.column(c).take(pa.array(kept, pa.int64())) for c in carry]
            yield pa.RecordBatch.from_arrays([*out.columns, *carried], names=[*names, *carry])

    return run


def routed_pages(snapshots: DataFrame, rules: RuleBook) -> DataFrame:
    """Snapshots with the rule their URL routes to; unrouted pages are left out."""
    routed = snapshots.withColumn("rule_id", rules.route(F.col("url"), authority(F.col("url"))))
    return routed.where(F.col("rule_id").isNotNull())


def article_pass(routed: DataFrame, rules: RuleBook, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply each routed page's rule once: candidates, cleaned values, body HTML and image links.

    Listing pages may share a host with articles. A page with list items but
    no body is one, and is left out. Columns named in ``carry`` pass through.
    """
    ensure_python_path(routed.sparkSession)
    out = T.StructType(ARTICLE_OUT.fields + [routed.schema[c] for c in carry])
    return routed.select("url", "rule_id", "html", *carry).mapInArrow(_parse_articles(rules, tuple(carry)), out)


def extract_article_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "rule_id", "date_text", "author", "body_html", "images")


def clean_extracted_fields(parsed: DataFrame) -> DataFrame:
    """Each field's candidate list beside the single value it reduces to."""
    return parsed.select(
        "url", "rule_id", "date_candidates", "date_text", "author_candidates", "author", F.size("images").alias("n_images")
    )


def listing_dates(entry_rows: DataFrame, rules: RuleBook, zone: str = "Asia/Shanghai") -> DataFrame:
    """Add ``create_time``: the entry's date text in epoch seconds, read with the listing rule's format."""
    fmt = rules.listing.time_format if rules.listing else None
    return entry_rows.withColumn("create_time", parse_epoch(F.col("date_text"), F.lit(fmt), zone))


def first_entries(numbered: DataFrame) -> DataFrame:
    """Per resolved link, the lowest-index entry that found it (a partial aggregate per link)."""
    entry = F.struct("index", "title", "block_type", "source", "create_time")
    return (
        numbered.where(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.min_by(entry, "index").alias("_e"))
        .select(F.col("link").alias("url"), "_e.*")
        .withColumnRenamed("create_time", "listing_time")
    )


def attach_listing(
    articles: DataFrame, snapshots: DataFrame, numbered: DataFrame, rules: RuleBook, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Join each extracted article to the entry that found it.

    The page's own date wins; the listing's date is the fallback.
    ``article_url`` is the final URL of the page's snapshot.
    """
    fmt = rules.time_format_of(F.col("rule_id"))
    page_time = parse_epoch(F.col("date_text"), fmt, zone)
    finals = snapshots.select("url", F.col("final_url").alias("article_url"))
    return (
        articles.join(first_entries(numbered), "url")
        .join(finals, "url")
        .withColumn("create_time", F.coalesce(page_time, F.col("listing_time")))
    )


def prepare_records(attached: DataFrame, run_time: int) -> DataFrame:
    """CMS-shaped records with the fixed defaults of a new archive and body."""
    style = F.when(F.coalesce(F.size("images"), F.lit(0)) > 0, F.lit(2)).otherwise(F.lit(0))
    return attached.select(
        "url",
        "article_url",
        "title",
        F.col("block_type").alias("tags"),
        F.col("create_time").alias("createtime"),
        F.lit(run_time).cast("long").alias("publishtime"),
        F.lit(1).alias("model_id"),
        F.lit("").alias("flag"),
        F.lit("").alias("keywords"),
        F.lit("").alias("description"),
        F.lit("").alias("diyname"),
        F.lit(0).alias("weigh"),
        F.lit(0).alias("views"),
        F.lit(0).alias("comments"),
        F.lit(0).alias("likes"),
        F.lit(0).alias("dislikes"),
        F.lit("normal").alias("status"),
        F.lit("all").alias("power"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"),
        F.col("body_html").alias("content"),
        style.alias("style"),
    )


def apply_field_hooks(records: DataFrame, hooks: dict[str, Callable[[Column], Column]] | None) -> DataFrame:
    """Run user functions on named columns after the defaults.

    A hook sees only its own column and may be any Column-to-Column function,
    a ``pandas_udf`` included; hooks for absent columns are ignored.
    """
    if not hooks:
        return records
    present = {name: fn(F.col(name)) for name, fn in hooks.items() if name in records.columns}
    return records.withColumns(present) if present else records
