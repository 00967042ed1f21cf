"""Many small records sent through a shuffle as few rows of packed arrays.

Records of one part travel together: a row holds, for each column, the bytes of a NumPy
array. Spark partitions, spills and retries the rows as usual, at a fraction of the cost of
a row for each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Records that a part should hold on average, tens of megabytes.
PART_RECORDS = 2_000_000


def part_count(records: int, each: int = PART_RECORDS) -> int:
    """In how many parts to deal so many records, with about ``each`` in one."""
    return max(8, -(-int(records) // each))


def schema(columns: dict[str, str]) -> str:
    return "part int, " + ", ".join(f"{name} binary" for name in columns)


def pack(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The records as one row for each part that has any."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        packed = []
        for values in columns.values():
            values = values[order]
            packed.append(pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in filled], pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *packed], ["part", *columns])


def unpack(table: pa.Table, columns: dict[str, str]) -> list[np.ndarray]:
    """The columns of all rows of ``table``, each joined to one array of the type named."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in columns.items()]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
