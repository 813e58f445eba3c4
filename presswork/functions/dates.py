"""Date texts to epoch seconds, in built-in expressions.

A site's date text is tried against the site's own format, then
``yyyy-M-d``, then ``yyyy-M-d H:m:s``; the whole text must match and be a
real calendar time. The zone name is appended to the text (and ``VV`` to the
pattern) so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork.functions.urls import strip_unicode

DEFAULT_ZONE = "Asia/Shanghai"

# The date patterns site rules may name, as Spark datetime patterns.
KNOWN_FORMATS = ["yyyy-M-d", "yyyy-M-d H:m:s", "yyyy-M-d H:m", "yyyy年M月d日H:m", "yyyy年M月d日 H:m"]
# Formats tried after the site's own, in order.
FALLBACK_FORMATS = ["yyyy-M-d", "yyyy-M-d H:m:s"]


def clean_date_text(text: Column) -> Column:
    """Trim Unicode white space and collapse inner runs to one space."""
    return F.regexp_replace(strip_unicode(text), r"(?U)\s+", " ")


def _try(text: Column, fmt: str, zone: str) -> Column:
    # "''" quotes a literal in Spark patterns; zone names hold none.
    stamped = F.concat(text, F.lit(" " + zone))
    return F.try_to_timestamp(stamped, F.lit(fmt + " VV"))


def parse_epoch(text: Column, site_format: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds of ``text`` read in ``zone``; null when no format fits."""
    t = clean_date_text(text)
    own = None
    for fmt in KNOWN_FORMATS:
        branch = F.when(site_format == fmt, _try(t, fmt, zone))
        own = branch if own is None else F.coalesce(own, branch)
    parsed = F.coalesce(own, *[_try(t, f, zone) for f in FALLBACK_FORMATS])
    return F.when(t.isNotNull() & (t != ""), F.unix_seconds(parsed))
