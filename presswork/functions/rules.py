"""Site rules: the declarative extraction configuration, and how a field applies.

``site_rules`` is a configuration table (one listing rule, one rule per
site). It is read once per job into a ``RuleBook``, with a hard bound on
its size, and handed to executors inside the extraction closure; routing
and host checks become literal expressions that stay in codegen.

A field is ``(name, path, mode, combine, pick, pattern, constant,
when_url_contains)``. The first field of a name whose ``when_url_contains``
is null or found in the URL applies.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions.html import Element, outer_html, select, text_of
from presswork.functions.urls import authority_of

@dataclass(frozen=True)
class FieldRule:
    name: str
    path: str | None
    mode: str | None
    combine: str | None
    pick: int | None
    pattern: str | None
    constant: str | None
    when_url_contains: str | None


@dataclass
class SiteRule:
    rule_id: str
    kind: str
    hosts: list[str]
    url_contains: str | None
    time_format: str | None
    fields: list[FieldRule] = field(default_factory=list)

    def field_for(self, name: str, url: str) -> FieldRule | None:
        for f in self.fields:
            if f.name == name and (f.when_url_contains is None or f.when_url_contains in url):
                return f
        return None


@dataclass
class RuleBook:
    rules: list[SiteRule]

    @classmethod
    def load(cls, site_rules: DataFrame) -> "RuleBook":
        """Read the rule table, which is configuration: one row per rule that people wrote."""
        rules = []
        for r in site_rules.collect():
            fields = [FieldRule(**f.asDict()) for f in (r["fields"] or [])]
            rules.append(SiteRule(r["rule_id"], r["kind"], list(r["hosts"] or []), r["url_contains"], r["time_format"], fields))
        rules.sort(key=lambda x: x.rule_id or "")
        return cls(rules)

    @property
    def listing(self) -> SiteRule | None:
        return next((r for r in self.rules if r.kind == "listing"), None)

    def listing_of(self, url: str) -> SiteRule | None:
        """The listing rule of the URL's host, if it is a listing host."""
        found = authority_of(url)
        return next((r for r in self.rules if r.kind == "listing" and found in r.hosts), None)

    @property
    def articles(self) -> list[SiteRule]:
        return [r for r in self.rules if r.kind == "article"]

    def by_id(self) -> dict[str, SiteRule]:
        return {r.rule_id: r for r in self.rules}

    def listing_hosts(self) -> list[str]:
        return sorted({h for r in self.rules if r.kind == "listing" for h in r.hosts})

    def allowed_domains(self) -> list[str]:
        """Every rule host and the authority of every ``url_contains``, lower-cased, port removed."""
        out = set()
        for r in self.rules:
            for h in r.hosts:
                out.add(re.sub(r":[0-9]*$", "", h.lower()))
            if r.url_contains:
                auth = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://", "", r.url_contains).split("/")[0]
                out.add(re.sub(r":[0-9]*$", "", auth.lower()))
        return sorted(d for d in out if d)

    def route(self, link: Column, authority: Column) -> Column:
        """Rule id of a link: first ``url_contains`` found in it by rule_id, else its exact authority."""
        expr = None
        for r in self.articles:
            if r.url_contains:
                cond = F.instr(link, F.lit(r.url_contains)) > 0
                expr = F.when(cond, F.lit(r.rule_id)) if expr is None else expr.when(cond, F.lit(r.rule_id))
        host_map: dict[str, str] = {}
        for r in self.articles:
            for h in r.hosts:
                host_map.setdefault(h, r.rule_id)
        if host_map:
            pairs = []
            for h, rid in sorted(host_map.items()):
                pairs += [F.lit(h), F.lit(rid)]
            by_host = F.try_element_at(F.create_map(*pairs), authority)
        else:
            by_host = F.lit(None).cast("string")
        return by_host if expr is None else expr.otherwise(by_host)

    def time_format_of(self, rule_id: Column) -> Column:
        pairs = []
        for r in self.rules:
            pairs += [F.lit(r.rule_id), F.lit(r.time_format)]
        if not pairs:
            return F.lit(None).cast("string")
        return F.try_element_at(F.create_map(*pairs), rule_id)


def _capture(value: str | None, pattern: str | None) -> str | None:
    """Group 1 of the first match, else the whole first match, else null."""
    if value is None or pattern is None:
        return value
    m = re.search(pattern, value)
    if not m:
        return None
    return m.group(1) if m.re.groups >= 1 else m.group(0)


def matches(root: Element, source: str, f: FieldRule) -> list[str]:
    """Every match of a field's path as strings, in document order."""
    if f.mode == "constant" or not f.path:
        return []
    found = select(root, f.path)
    if f.mode == "outer_html":
        return [outer_html(source, n) for n in found]
    return [text_of(n) for n in found]


def listing_rows(root: Element, rule: SiteRule | None, url: str) -> list[Element]:
    """The list items of a listing page; none without a rule for them."""
    rows = rule.field_for("rows", url) if rule else None
    return select(root, rows.path) if rows is not None and rows.path else []


def apply_field(root: Element, source: str, f: FieldRule | None, trim: bool) -> str | None:
    """One value from a field.

    ``pick`` takes that 0-based match; ``strip_concat`` joins all stripped
    matches; the pattern then keeps group 1 or the whole match; ``trim``
    strips Unicode white space; with no pick the first non-empty result
    wins; a constant field gives its constant.
    """
    if f is None:
        return None
    if f.mode == "constant":
        return f.constant
    found = matches(root, source, f)
    if f.combine == "strip_concat":
        candidates = ["".join(m.strip() for m in found)]
    elif f.pick is not None:
        candidates = [found[f.pick] if 0 <= f.pick < len(found) else None]
    else:
        candidates = found
    for value in candidates:
        value = _capture(value, f.pattern)
        if value is not None and trim:
            value = value.strip()
        if f.pick is not None or f.combine == "strip_concat":
            return value
        if value:
            return value
    return None
