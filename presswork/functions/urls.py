"""URL columns: authority, host, absolute-link test, resolution and equivalence keys.

Everything but relative-link resolution is a built-in expression and stays
in whole-stage codegen. Resolution follows RFC 3986 in an Arrow UDF, and
only links that are not already absolute take the Python path.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from presswork.session import ensure_python_path

# A leading scheme: letters, digits, '+', '-' or '.', then ':'.
SCHEME_RE = r"^[A-Za-z0-9+.\-]+:"
# Authority: what follows '//' up to the next '/', '?' or '#'.
AUTHORITY_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"
# Unicode white space at either end of a string.
EDGE_SPACE_RE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, EDGE_SPACE_RE, "")


def authority(url: Column) -> Column:
    """The authority of an absolute URL exactly as written (userinfo and port included); null if none."""
    a = F.regexp_extract(url, AUTHORITY_RE, 1)
    return F.when(url.rlike(AUTHORITY_RE), a)


def authority_of(url: str) -> str | None:
    """``authority`` for one URL inside a Python step."""
    found = re.match(AUTHORITY_RE, url)
    return found and found.group(1)


def host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, without userinfo or port."""
    a = authority(url)
    no_user = F.regexp_replace(a, r"^.*@", "")
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.lower(no_port)


def has_scheme(link: Column) -> Column:
    return link.rlike(SCHEME_RE)


# The five parts of a URL; every string matches.
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments worked out."""
    out: list[str] = []
    segments = path.split("/")
    for i, segment in enumerate(segments):
        last = i == len(segments) - 1
        if segment == "..":
            if len(out) > 1:
                out.pop()
        elif segment != ".":
            out.append(segment)
            continue
        if last:
            out.append("")
    return "/".join(out)


def join_url(base: str, link: str) -> str:
    """``link`` resolved against ``base`` by RFC 3986, section 5.2; never raises.

    Empty queries and fragments are kept, and so is text that no URL may hold.
    """
    scheme, authority_, path, query, fragment = _PARTS.fullmatch(link).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query, _ = _PARTS.fullmatch(base).groups()
        if authority_ is None:
            authority_ = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                folder = base_path[: base_path.rfind("/") + 1] or ("/" if authority_ is not None else "")
                path = _without_dots(folder + path)
            else:
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    parts = [(scheme, "", ":"), (authority_, "//", ""), (path, "", ""), (query, "?", ""), (fragment, "#", "")]
    return "".join(before + part + after for part, before, after in parts if part is not None)


@F.arrow_udf(StringType())
def _join(base: pa.Array, ref: pa.Array) -> pa.Array:
    pairs = zip(base.to_pylist(), ref.to_pylist(), strict=True)
    return pa.array([None if b is None or r is None else join_url(b, r) for b, r in pairs], pa.string())


#: Not called deterministic, or Spark would resolve each link twice when a filter on it follows, in two workers per task.
_join_once = _join.asNondeterministic()


def resolve(base: Column, href: Column) -> Column:
    """``href`` made absolute against ``base``.

    The link is stripped of Unicode white space first; a link with a leading
    scheme is kept as it is; null or empty gives null. A link merely
    containing ``http`` elsewhere (``/img/http0.png``) is relative.
    """
    ensure_python_path(SparkSession.getActiveSession())
    link = strip_unicode(href)
    return (
        F.when(link.isNull() | (link == ""), F.lit(None).cast("string"))
        .when(has_scheme(link), link)
        .otherwise(_join_once(base, link))
    )


def link_key(link: Column) -> Column:
    """Equivalence key of a link: no fragment, query parameters sorted, scheme and host lower-cased.

    Parameters are sorted by their whole ``name=value`` text; everything
    else (path case, port, userinfo) is compared exactly.
    """
    no_frag = F.regexp_replace(link, "#.*$", "")
    head = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    has_query = no_frag.contains("?")
    query = F.regexp_extract(no_frag, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&", -1)), "&")
    scheme = F.regexp_extract(head, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    auth = F.regexp_extract(head, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)", 1)
    rest = F.regexp_extract(head, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*(.*)$", 1)
    user = F.regexp_extract(auth, r"^(.*@)", 1)
    hostport = F.regexp_replace(auth, r"^.*@", "")
    hostname = F.regexp_extract(hostport, r"^([^:]*)", 1)
    port = F.regexp_extract(hostport, r"(:.*)$", 1)
    normal_head = F.when(
        head.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"),
        F.concat(F.lower(scheme), F.lit("://"), user, F.lower(hostname), port, rest),
    ).otherwise(head)
    return F.when(has_query, F.concat(normal_head, F.lit("?"), sorted_query)).otherwise(normal_head)
