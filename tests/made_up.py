"""A small made-up crawl written as Parquet tables, for golden tests of the discovery jobs.

All pages, links and titles are invented for the tests. The rule table is
copied from a real data folder, so the listing host is
``www.campus-north.test`` and the article rules are the real ones.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE = "http://www.campus-north.test"
UTC = dt.timezone.utc


def listing_html(items: list[tuple[str | None, str, str]], next_href: str | None) -> str:
    rows = []
    for href, title, date in items:
        link = f'<a href="{href}" title="{title}">{title}</a>' if href is not None else f'<a title="{title}">{title}</a>'
        rows.append(f'<li><span class="it-title">{link}</span><span class="it-date">{date}</span></li>')
    pager = f'<a class="prev" href="list.htm">prev</a><a class="next" href="{next_href}">next</a>' if next_href is not None else ""
    return (
        '<!DOCTYPE html><html><body><div class="top-nav"><a href="/">home</a></div>'
        f'<div class="news-col"><ul class="item-list">{"".join(rows)}</ul>'
        f'<div class="pager">{pager}</div></div></body></html>'
    )


def article_html(date_text: str, author_text: str, body: str) -> str:
    """A page for rule R02 (hosts www/news.campus-north.test)."""
    return (
        '<html><body><div class="article"><div class="arti-metas">'
        f"<span>{date_text}</span><span>{author_text}</span></div>"
        f'<div class="content-main">{body}</div></div></body></html>'
    )


# Section A: three pages; the last ends its chain with a javascript link.
A1, A2, A3 = f"{BASE}/a/list.htm", f"{BASE}/a/list2.htm", f"{BASE}/a/list3.htm"
# Section B: its third page links back to the second (a cycle).
B1, B2, B3 = f"{BASE}/b/list.htm", f"{BASE}/b/list2.htm", f"{BASE}/b/list3.htm"
# Section C: its start page was never fetched successfully.
C1 = f"{BASE}/c/list.htm"

PAGES = {
    A1: listing_html(
        [
            ("../info/1.htm", "First &amp; one", "2024-01-14"),
            ("/a/info/2.htm#top", "Second", " 2024-1-2 "),
            ("  http://www.rumor-check.test/x/3.htm  ", "Third", "2024-2-30"),
            (None, "No link", "2024-01-01"),
        ],
        "list2.htm",
    ),
    A2: listing_html(
        [
            ("http://www.campus-north.test/info/1.htm", "First again", "2024-01-10"),
            ("http://offsite.example.test/p.htm", "Off site", "2024-01-09"),
            ("/img/http0.htm?b=2&a=1", "Query", "2024-01-08 10:20:30"),
        ],
        "/a/list3.htm",
    ),
    A3: listing_html([("info/9.htm", "Ninth", "2024-01-01")], "javascript:void(0)"),
    B1: listing_html([("/b/info/5.htm", "Fifth", "2024-03-01")], "list2.htm"),
    B2: listing_html([("/b/info/6.htm", "Sixth", "2024-03-02")], "list3.htm"),
    B3: listing_html([("/b/info/7.htm?a=1&b=2", "Seventh", "2024-03-03")], "list2.htm"),
}

ARTICLES = {
    f"{BASE}/info/1.htm": article_html(
        "发布时间：2024-01-14",
        "作者：  Desk One ",
        '<p>Hello</p><img src="/up/a.png"><img src="/up/a.png"><img src="pic/b.png">'
        '<img src="http://offsite.example.test/c.png">',
    ),
    f"{BASE}/a/info/2.htm": article_html("发布时间：2024-1-2 8:05:09", "作者：Two", "<p>Body two</p>"),
    f"{BASE}/a/info/9.htm": article_html("发布时间：2024-2-30", "作者：", "<p>Nine"),
}

SECTIONS = [
    ("campus_news", "alpha", A1, 1),
    ("campus_news", "beta", B1, 2),
    ("campus_news", "gamma", C1, 3),
    ("campus_news", "alpha-again", A1, 4),
]

SEEN = [
    ("campus_news", "article", f"{BASE}/b/info/6.htm"),
    ("campus_news", "article", f"{BASE}/b/info/6.htm"),
    ("other_source", "article", f"{BASE}/a/info/9.htm"),
    ("campus_news", "image", f"{BASE}/up/a.png"),
]


def write_tables(folder: str, real_dir: str) -> str:
    os.makedirs(folder, exist_ok=True)
    t0 = dt.datetime(2024, 3, 10, tzinfo=UTC)
    rows = []
    page_id = 1
    for url, html in {**PAGES, **ARTICLES}.items():
        rows.append((page_id, url, url, t0 + dt.timedelta(minutes=page_id), 200, html))
        page_id += 1
    # An older fetch of A1 with other content, a failed fetch and a 503 of C1.
    rows.append((page_id, A1, A1, t0 - dt.timedelta(days=1), 200, listing_html([("/old.htm", "Old", "2024-01-01")], None)))
    rows.append((page_id + 1, C1, C1, t0, 404, "<html>not found</html>"))
    rows.append((page_id + 2, C1, C1, t0, 503, None))
    # A later re-poll of B1 showing the same entries.
    rows.append((page_id + 3, B1, B1, t0 + dt.timedelta(days=1), 200, PAGES[B1]))
    pages = pa.table(
        {
            "page_id": pa.array([r[0] for r in rows], pa.int64()),
            "url": [r[1] for r in rows],
            "final_url": [r[2] for r in rows],
            "fetched_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "http_status": pa.array([r[4] for r in rows], pa.int32()),
            "html": [r[5] for r in rows],
        }
    )
    pq.write_table(pages, os.path.join(folder, "crawl_pages.parquet"))
    sections = pa.table(
        {
            "source": [s[0] for s in SECTIONS],
            "block_type": [s[1] for s in SECTIONS],
            "start_url": [s[2] for s in SECTIONS],
            "section_no": pa.array([s[3] for s in SECTIONS], pa.int32()),
        }
    )
    pq.write_table(sections, os.path.join(folder, "crawl_sections.parquet"))
    seen = pa.table({"source": [s[0] for s in SEEN], "kind": [s[1] for s in SEEN], "url": [s[2] for s in SEEN]})
    pq.write_table(seen, os.path.join(folder, "seen_urls.parquet"))
    pq.write_table(pq.read_table(os.path.join(real_dir, "site_rules.parquet")), os.path.join(folder, "site_rules.parquet"))
    return folder
