"""Utilities for processing Arrow record batches on executors."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the ``key`` column so that no group spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := keys.searchsorted(keys[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer.clear()
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
