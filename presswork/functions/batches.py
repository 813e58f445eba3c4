"""Arrow batches of whole pages, cut into small ones.

Spark fills a batch with up to ``spark.sql.execution.arrow.maxRecordsPerBatch``
rows, whatever they hold. A step that turned all their pages into Python
strings, and kept all their results, would need more memory the more pages a
task reads and the longer they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of page text that a step turns into Python strings at once; a longer page is handled alone.
TEXT_BYTES = 1 << 20


def few_pages(batches: Iterable[pa.RecordBatch], text: str = "html", size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in order, in views of at most ``size`` bytes of the column ``text`` or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
