"""Checksums of long groups of rows, without holding a group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.words import in_small_batches


def joined_sha256(rows: DataFrame, key: str, line: str, separator: str) -> DataFrame:
    """``key`` and ``sha256`` (lowercase hexadecimal) of the ``line`` of its rows, joined by ``separator``.

    The rows of a key must follow each other within one partition, in the order in which they are joined. They
    pass by one batch at a time, so a group may be of any length. Null lines are empty ones.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, between = None, None, separator.encode()
        for batch in batches:
            done = []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if running is None or k != last:
                    if running is not None:
                        done.append((last, running.hexdigest()))
                    last, running = k, hashlib.sha256()
                else:
                    running.update(between)
                running.update((text.as_py() or "").encode())
            yield found(done)
        if running is not None:
            yield found([(last, running.hexdigest())])

    kind = rows.schema[key].dataType
    arrow = {"binary": pa.binary(), "bigint": pa.int64()}[kind.simpleString()]

    def found(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], arrow), pa.array([d for _, d in done], pa.string())],
                                          [key, "sha256"])

    return in_small_batches(rows.select(key, line)).mapInArrow(digest, f"{key} {kind.simpleString()}, sha256 string")
