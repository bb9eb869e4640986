"""SHA-256 over text that is spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(rows: DataFrame, key: str, order: Sequence[str], texts: Sequence[str], between: str = "") -> DataFrame:
    """``key`` and, for each column of ``texts``, the hex digest of its non-null values in ``order``, joined by ``between``.

    A digest has to see its bytes in order, so one task reads all rows of a key. It reads them sorted, as a
    stream, and holds one Arrow batch and the running state, however many rows the key has.
    """

    gap = between.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, states, begun = None, [], []
        for b in batches:
            done, keys = [], b.column(key).to_pylist()
            columns = [b.column(t).to_pylist() for t in texts]
            for k, *parts in zip(keys, *columns):
                if k != current:
                    if current is not None:
                        done.append((current, *(s.hexdigest() for s in states)))
                    current, states, begun = k, [hashlib.sha256() for _ in texts], [False] * len(texts)
                for i, part in enumerate(parts):
                    if part is not None:
                        states[i].update((gap if begun[i] else b"") + part.encode("utf-8", "surrogatepass"))
                        begun[i] = True
            if done:
                yield as_batch(done)
        if current is not None:
            yield as_batch([(current, *(s.hexdigest() for s in states))])

    def as_batch(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), *(pa.string() for _ in texts)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names=[key, *texts])

    sorted_rows = rows.select(key, *order, *texts).repartition(key).sortWithinPartitions(key, *order)
    return sorted_rows.mapInArrow(digest, f"{key} long, " + ", ".join(f"{t} string" for t in texts))
