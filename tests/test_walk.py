"""The pagination walk on random next-link graphs, against a page-by-page walk."""

from __future__ import annotations

import random

import pytest

from presswork.operators import listing as ls


def graph(rnd: random.Random, n_pages: int):
    """Pages p0..pn with at most one next link each; some links leave the fetched pages."""
    pages = [f"p{i}" for i in range(n_pages)]
    fetched = {p for p in pages if rnd.random() > 0.05}
    links = {}
    for i, page in enumerate(pages):
        roll = rnd.random()
        if roll < 0.7 and i + 1 < n_pages:
            links[page] = pages[i + 1]  # a chain
        elif roll < 0.8:
            links[page] = rnd.choice(pages)  # a jump back or ahead, often a cycle
        elif roll < 0.85:
            links[page] = "missing"  # a link to a page never fetched
        else:
            links[page] = None  # the chain ends
    return pages, fetched, links


def slow_walk(seeds, fetched, links, max_depth):
    out = set()
    for section_no, start in seeds:
        if start not in fetched:
            continue
        depth, page, visited = 0, start, set()
        while page not in visited:
            visited.add(page)
            out.add((section_no, page, depth))
            nxt = links.get(page)
            if nxt is None or nxt not in fetched or depth + 1 > max_depth:
                break
            page, depth = nxt, depth + 1
    return out


@pytest.mark.parametrize("seed,max_depth", [(1, 1000), (2, 5), (3, 0), (4, 37)])
def test_walk_equals_a_page_by_page_walk(spark, seed, max_depth):
    rnd = random.Random(seed)
    pages, fetched, links = graph(rnd, 300)
    # Many seeds, some sharing a start page, one start never fetched.
    seeds = [(no, rnd.choice(pages)) for no in range(40)] + [(40, "never-fetched")]
    seeds_df = spark.createDataFrame(
        [(no, "src", f"tag{no}", start) for no, start in seeds],
        "section_no int, source string, block_type string, start_url string",
    )
    urls = spark.createDataFrame([(p,) for p in sorted(fetched)], "url string")
    edges = spark.createDataFrame([(p, n) for p, n in links.items()], "url string, next_url string")
    got = {
        (r["section_no"], r["url"], r["depth"])
        for r in ls.walk_pagination(seeds_df, urls, edges, max_depth).collect()
    }
    assert got == slow_walk(seeds, fetched, links, max_depth)
