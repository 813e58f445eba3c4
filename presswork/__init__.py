"""presswork: a Spark-native news ingestion engine.

It turns tables and streams of already-fetched web pages into a clean,
deduplicated news archive: link discovery over paginated listings,
rule-driven article extraction, date normalisation, image mirroring,
seen-URL filtering and a keyed merge into archive, body and tag tables.

Every operator is a DataFrame-to-DataFrame function; whole jobs live in
``presswork.plans`` and streaming jobs in ``presswork.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

