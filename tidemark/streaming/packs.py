"""Pack records that share a key into serialized rows for a sequential stateful processor.

``transformWithState`` converts its input cell by cell, in the single task that owns the key.
Packing moves conversion and sorting before the shuffle, where they run in parallel across tasks.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from heapq import merge
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

ROWS_PER_PACK = 4096
KEY_HASH = "_key_hash"
PACK_COLUMNS = ("_first", "_others")


def pack(keys: Sequence[str], order: Sequence[int], rows: pa.Table) -> pa.Table:
    """Serialize each key's rows into packs, sorted by the column indices in ``order``.

    The result has the ``keys`` columns followed by ``PACK_COLUMNS``. The last column of ``rows``
    must be ``KEY_HASH``, which is only used to make rows with equal keys adjacent.
    """
    rows = rows.sort_by(KEY_HASH)
    get_key = itemgetter(-1, *map(rows.column_names.index, keys))
    batches = rows.to_batches(ROWS_PER_PACK)
    records = (
        record
        for batch in batches
        for record in zip(*map(_column_to_list, batch.columns))
    )
    key_indices = []
    first_records = []
    remaining_records = []
    offset = 0
    for _, group in groupby(records, get_key):
        sorted_records = sorted(
            (record[:-1] for record in group), key=partial(_position, order)
        )
        for start in range(0, len(sorted_records), ROWS_PER_PACK):
            key_indices.append(offset)
            first_records.append(pickle.dumps(sorted_records[start]))
            remaining_records.append(
                pickle.dumps(sorted_records[start + 1 : start + ROWS_PER_PACK])
            )
        offset += len(sorted_records)
    key_table = rows.take(pa.array(key_indices, pa.int64())).select(keys)
    payloads = (
        pa.array(column, pa.binary()) for column in (first_records, remaining_records)
    )
    return pa.table([*key_table.columns, *payloads], [*keys, *PACK_COLUMNS])


def unpack(packs: Iterable[Sequence], order: Sequence[int]) -> Iterator[tuple]:
    """Merge one key's packs into sorted records, nulls first, deserializing each pack lazily."""
    iterators = (_deserialize_pack(first, remaining) for *_, first, remaining in packs)
    return merge(*iterators, key=partial(_position, order))


def _deserialize_pack(first: bytes, remaining: bytes) -> Iterator[tuple]:
    yield pickle.loads(first)
    yield from pickle.loads(remaining)


def _position(order: Sequence[int], record: tuple) -> list:
    sort_key = []
    for index in order:
        sort_key += record[index] is not None, record[index]
    return sort_key


def _column_to_list(column: pa.Array) -> list:
    is_non_null_integer = pa.types.is_integer(column.type) and not column.null_count
    return column.to_numpy().tolist() if is_non_null_integer else column.to_pylist()
