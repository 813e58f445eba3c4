"""Rules learned from pages alone find the bodies that the written rules find."""

from __future__ import annotations

from presswork.functions.html import parse_html
from presswork.operators import reports as rp
from presswork.operators.rule_learning import learn_site_rules, paragraph_holders
from presswork.plans import discovery_jobs as dj
from presswork.session import run_folder


def page(text: str, holder: str = "text") -> str:
    """A made-up page whose menu holds more text than its article, the same on every page."""
    return f"<div id='menu'><p>{'menu ' * 50}</p></div><div class='{holder}'><p>{text}<p>more</div><div class='foot'>end</div>"


def test_the_place_of_varying_paragraphs_wins(spark):
    assert [(path, size) for path, size, _ in paragraph_holders(parse_html(page("abc")))] == [("//div[@id='menu']", 249), ("//div[@class='text']", 8), ("//div[@class='foot']", 3)]
    rows = [(f"http://a.test/news/{i}", page(f"story {i}")) for i in range(9)]
    rows += [(f"http://a.test/old/{i}", page(f"tale {i}", "old-text")) for i in range(6)]
    rows += [(f"http://a.test/rare/{i}", page(f"note {i}", "rare")) for i in range(2)] + [("http://b.test/1", "<p>no place</p>"), ("no address", page("x"))]
    (rule,) = learn_site_rules(spark.createDataFrame(rows, "url string, html string")).collect()
    assert rule.hosts == ["a.test"]
    assert [(f.name, f.path, f.when_url_contains) for f in rule.fields if f.name == "body"] == [
        ("body", "//div[@class='old-text']", "//a.test/old/"),
        ("body", "//div[@class='text']", None),
    ]


def test_learned_rules_agree_with_written_ones(spark, small_dir):
    root = run_folder(spark, "learned")
    learned = {r.url: r.body_html for r in dj.learn_site_rules(spark, small_dir, root).collect()}
    written = {r.url: r.body_html for r in dj.extract_article_fields(spark, small_dir).collect() if r.url in learned}
    assert len(written) > 50
    assert sum(learned[url] == body for url, body in written.items()) >= 0.9 * len(written)
    assert rp.validate_site_rules(spark.read.parquet(f"{root}/site_rules.parquet")).count() == 0
