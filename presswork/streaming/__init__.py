"""Structured Streaming jobs.

Each job takes a streaming DataFrame (``spark.readStream`` over a folder
that fetched pages or feed records land in) and keeps durable tables
current. Progress lives in a checkpoint folder and every micro-batch is
committed by batch id, so a job stopped at any point resumes without
repeating or losing a write. Seen state never expires, like the stored seen
sets, and nothing carries a watermark: late rows are always accepted.
"""
