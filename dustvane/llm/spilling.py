"""Task-local arrays and a priority queue that spill to disk when they exceed a memory limit.

Spill files are anonymous temporary files in Spark's local directory and, like Spark's own, are
deleted with the task. Nothing outside the task reads them, so executor loss only causes a retry.
"""

import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from dustvane.llm.arrays import run_offsets

MEMORY_ROWS = 2**22

_CHUNK_ROWS = 2**16
_ABSENT = -1


@dataclass(frozen=True)
class Workspace:
    """Array allocator that memory-maps arrays with more than ``memory_rows`` entries."""

    memory_rows: int = MEMORY_ROWS

    def spill_file(self) -> BinaryIO:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, size: int, dtype: type = np.int64) -> np.ndarray:
        if size <= self.memory_rows:
            return np.zeros(size, dtype)
        with self.spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def chunks(self, size: int) -> list[slice]:
        """Split ``size`` rows into slices small enough to process in memory."""
        step = min(self.memory_rows, _CHUNK_ROWS)
        return [slice(start, min(start + step, size)) for start in range(0, size, step)]


class SpillingQueue:
    """A monotone priority queue of non-negative integers with bulk pushes and pops.

    Each priority in ``[0, size)`` is used exactly once. The current page of priorities is an
    in-memory table. Entries for later pages are buffered, spilled to a file in runs when the
    buffer is full, and read back when their page is loaded.
    """

    def __init__(self, size: int, workspace: Workspace) -> None:
        self._size = size
        self._space = workspace
        self._page_rows = workspace.memory_rows
        self._page = 0
        self._table = np.full(min(size, workspace.memory_rows), _ABSENT)
        self._buffered = defaultdict(list)
        self._buffered_rows = 0
        self._runs, self._file = defaultdict(list), None

    def push(self, priorities: np.ndarray, values: np.ndarray) -> None:
        """Add entries. Input grouped by page produces fewer runs."""
        if self._size <= self._page_rows:
            self._table[priorities] = values
            return
        pages, rows = np.divmod(priorities, self._page_rows)
        offsets = run_offsets(pages)
        for start, end in zip(offsets, offsets[1:]):
            if pages[start] == self._page:
                self._table[rows[start:end]] = values[start:end]
            else:
                self._buffered[pages[start]].append(
                    np.stack([rows[start:end], values[start:end]])
                )
                self._buffered_rows += end - start
        if 4 * self._buffered_rows > self._page_rows:
            self._spill()

    def drain(self) -> Iterator[np.ndarray]:
        """Yield all values in priority order, in batches of consecutive priorities.

        The caller must push the entry with the next priority before requesting another batch.
        """
        for self._page, page_start in enumerate(range(0, self._size, self._page_rows)):
            table = self._load()[: self._size - page_start]
            row, lookahead_rows = 0, _CHUNK_ROWS
            while row < len(table):
                lookahead = table[row : row + lookahead_rows]
                gap_index = lookahead.argmin()
                batch = (
                    lookahead[:gap_index]
                    if lookahead[gap_index] == _ABSENT
                    else lookahead
                )
                if not len(batch):
                    raise RuntimeError(
                        f"nothing was pushed with priority {page_start + row}"
                    )
                yield batch
                row = row + len(batch)
                lookahead_rows = min(2 * len(batch) + 1024, _CHUNK_ROWS)
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or self._space.spill_file()
        for page, entries in self._buffered.items():
            start = self._file.seek(0, os.SEEK_END)
            self._runs[page].append(
                (start, self._file.write(np.hstack(entries).tobytes()))
            )
        self._buffered, self._buffered_rows = defaultdict(list), 0

    def _load(self) -> np.ndarray:
        if self._page:
            self._table[:] = _ABSENT
        for start, size in self._runs.pop(self._page, ()):
            self._file.seek(start)
            rows, values = np.frombuffer(self._file.read(size), np.int64).reshape(2, -1)
            self._table[rows] = values
        for rows, values in self._buffered.pop(self._page, ()):
            self._table[rows] = values
        return self._table
