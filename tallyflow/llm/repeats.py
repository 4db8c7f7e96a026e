"""Fixed-size summaries of the hashes in a corpus, for use inside tasks.

``repeated_filter`` marks hashes that occur at least twice, ``frequency_levels`` estimates how
often hashes occur.  Both have a size set in advance, however large the corpus is: a fuller
filter only lets more hashes pass, and a fuller estimate only orders them less sharply.  What
is built on them must stay right when either errs to that side.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])

FILTER_BITS = 1 << 27
_PAGE_BITS = 1 << 19
LEVEL_CELLS = 1 << 21
_PAGE_CELLS = 1 << 15


def _pages(rows: DataFrame, size: int, make: Callable, merge: Callable) -> Iterator[tuple[int, bytes]]:
    """Rows ``(page, content)`` merged page by page; all pages together have a fixed size.

    All come in one job: a job for each partition would fill the driver with records of jobs."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, content in zip(batch["page"].to_pylist(), batch["content"].to_pylist()):
                if page not in pages:
                    pages[page] = make(size)
                merge(pages[page], content)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pages, pa.int32()), pa.array([p.tobytes() for p in pages.values()], pa.binary())],
            ["page", "content"])

    done = rows.repartition("page").mapInArrow(merged, "page int, content binary")
    return ((page.as_py(), content.as_py()) for batch in done.toArrow().to_batches()
            for page, content in zip(batch["page"], batch["content"]))


def repeated_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for every hash (the one BIGINT column) that occurs in two or more rows."""
    # a few bits beyond the filter's own are enough to tell repeats, and fewer bytes to move
    short = hashes.select(F.col(hashes.columns[0]).bitwiseAND((1 << 40) - 1).alias("hash"))
    bit = F.col("hash") % FILTER_BITS
    bits = (short.groupBy("hash").count().filter("count > 1")
            .select(F.floor(bit / _PAGE_BITS).cast("int").alias("page"),
                    (bit % _PAGE_BITS).cast("int").alias("content")))

    def mark(page: np.ndarray, at: int) -> None:
        page[at >> 3] |= 1 << (at & 7)

    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page, content in _pages(bits, _PAGE_BITS // 8, lambda n: np.zeros(n, np.uint8), mark):
        out[page * _PAGE_BITS // 8:(page + 1) * _PAGE_BITS // 8] = np.frombuffer(content, np.uint8)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may occur more than once."""
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_pages(counts: np.ndarray) -> pa.RecordBatch:
    """A task's counts per cell as pages for ``frequency_levels``."""
    pages = counts.astype(np.uint32).reshape(-1, _PAGE_CELLS)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(pages)), pa.int32()), pa.array([p.tobytes() for p in pages], pa.binary())],
        ["page", "content"])


def cells(hashes: np.ndarray) -> np.ndarray:
    """The counter of each hash."""
    return (hashes >> np.uint64(40) & np.uint64(LEVEL_CELLS - 1)).astype(np.int64)


def frequency_levels(pages: DataFrame) -> np.ndarray:
    """The level of every cell: four steps for each doubling of its count."""
    def add(page: np.ndarray, content: bytes) -> None:
        page += np.frombuffer(content, np.uint32)

    counts = np.zeros(LEVEL_CELLS, dtype=np.uint64)
    for page, content in _pages(pages, _PAGE_CELLS, lambda n: np.zeros(n, np.uint64), add):
        counts[page * _PAGE_CELLS:(page + 1) * _PAGE_CELLS] = np.frombuffer(content, np.uint64)
    return (4 * np.log2(counts + 1.0)).astype(np.uint8)
