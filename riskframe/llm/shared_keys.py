"""Find keys that occur in multiple documents, where each document has hundreds of mostly unique keys."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.batches import get_run_lengths, find_run_starts, stable_argsort
from riskframe.llm.frames import materialize, get_shuffle_partitions
from riskframe.runtime import ship_package

# Target number of records sorted at once, on both the map and reduce sides of the shuffle.
LANE_RECORDS = 400_000
# A key with more than this many records in one chunk is treated as a hot key.
HOT_KEY_THRESHOLD = 4

_PLAIN, _LEADER, _FOLLOWER = _ROLES = range(3)
_KEY_OCCURRENCE_SCHEMA = (
    "doc_id long, place long, first_doc long, first_place long, key long"
)

# Yields int64 arrays with three rows: key, document id, and position within the document.
KeyExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def find_shared_keys(
    rows: DataFrame, extract_keys: KeyExtractor, expected_records: int
) -> DataFrame:
    """Return ``doc_id, place, first_doc, first_place`` for each record whose key occurs in multiple documents.

    A key's first occurrence is the one with the smallest document id and position. ``expected_records``
    is the approximate record count. Records are packed for the shuffle and hash-partitioned by key into
    logical partitions (the ``lane`` column). To limit skew, only two records per chunk of a hot key (the
    leaders) go to that key's partition. The rest (the followers) are salted across all partitions and
    look up the first occurrence through a join that Spark can split.
    """
    ship_package(rows.sparkSession)
    n_partitions = max(
        4 * get_shuffle_partitions(rows), expected_records // LANE_RECORDS
    )

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _concat_into_chunks(
            array for batch in batches for array in extract_keys(batch)
        ):
            yield _pack_records(records, n_partitions)

    # A record's partition depends on its chunk, so a retried task must see its rows in the same order.
    sorted_rows = rows.sortWithinPartitions(*rows.columns)
    packed = sorted_rows.mapInArrow(
        partition_records, "lane long, role long, records binary"
    )
    occurrences = materialize(
        packed.groupBy("lane").applyInArrow(_resolve_partition, _KEY_OCCURRENCE_SCHEMA)
    )
    resolved = occurrences.filter("first_doc is not null")
    followers = occurrences.filter("first_doc is null").select("key", "doc_id", "place")
    leaders = resolved.select("key", "first_doc", "first_place")
    return resolved.unionByName(followers.join(leaders, "key")).drop("key")


def _concat_into_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_records = [], 0
    for array in arrays:
        buffer.append(array)
        n_records += array.shape[1]
        if n_records >= LANE_RECORDS:
            yield np.concatenate(buffer, axis=1)
            buffer, n_records = [], 0
    if n_records:
        yield np.concatenate(buffer, axis=1)


def _argmin_per_run(
    starts: np.ndarray, counts: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Return the index of the smallest record in each run, comparing ``columns`` lexicographically."""
    is_tied = np.ones(counts.sum(), bool)
    for column in (*columns, np.arange(len(is_tied))):
        run_min = np.minimum.reduceat(
            np.where(is_tied, column, np.iinfo(np.int64).max), starts
        )
        is_tied &= column == np.repeat(run_min, counts)
    return run_min


def _find_frequent_keys(
    keys: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of keys occurring more than ``threshold`` times, sorted by key, with run starts and counts."""
    order = np.argsort(keys)
    counts = get_run_lengths(find_run_starts(keys[order]), len(keys))
    order = order[np.repeat(counts > threshold, counts)]
    counts = counts[counts > threshold]
    return order, np.cumsum(counts) - counts, counts


def _pack_records(records: np.ndarray, n_partitions: int) -> pa.RecordBatch:
    keys, doc_ids, positions = records
    hot_idx, starts, counts = _find_frequent_keys(keys, HOT_KEY_THRESHOLD)
    roles = np.full(len(keys), _PLAIN)
    roles[hot_idx] = _FOLLOWER
    for sort_key in (doc_ids[hot_idx], ~doc_ids[hot_idx]):
        roles[
            hot_idx[_argmin_per_run(starts, counts, sort_key, positions[hot_idx])]
        ] = _LEADER
    salted_keys = np.where(roles == _FOLLOWER, keys + doc_ids + positions, keys).view(
        np.uint64
    )
    partition_ids = (salted_keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).view(
        np.int64
    ) * n_partitions >> 31
    group_ids = partition_ids * len(_ROLES) + roles
    order = stable_argsort(group_ids)
    starts = find_run_starts(group_ids[order])
    partition_ids, group_roles = np.divmod(group_ids[order[starts]], len(_ROLES))
    # Splitting into byte planes makes the leading zeros of all records contiguous, so they compress well.
    byte_planes = (
        records.take(order, axis=1)[..., None].view(np.uint8).transpose(0, 2, 1)
    )
    packed = [
        part.copy().tobytes() for part in np.split(byte_planes, starts[1:], axis=2)
    ]
    return pa.record_batch(
        {
            "lane": partition_ids,
            "role": group_roles,
            "records": pa.array(packed, pa.binary()),
        }
    )


def _resolve_partition(lane: pa.Table) -> pa.Table:
    byte_planes = [
        np.frombuffer(packed, np.uint8).reshape(3, 8, -1)
        for packed in lane["records"].to_pylist()
    ]
    roles = np.repeat(lane["role"].to_numpy(), [part.shape[2] for part in byte_planes])
    records = (
        np.concatenate(byte_planes, axis=2)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[..., 0]
    )
    keys, doc_ids, positions = records[:, roles == _FOLLOWER]
    nulls = pa.nulls(len(keys), pa.int64())
    column_names = ["doc_id", "place", "first_doc", "first_place", "key"]
    followers = pa.table([doc_ids, positions, nulls, nulls, keys], column_names)

    unsalted_idx = np.flatnonzero(roles != _FOLLOWER)
    repeated_idx, starts, counts = _find_frequent_keys(records[0, unsalted_idx], 1)
    keys, doc_ids, positions = records.take(unsalted_idx[repeated_idx], axis=1)
    run_argmins = _argmin_per_run(starts, counts, doc_ids, positions)
    emit_key = np.zeros(len(keys), bool)
    emit_key[run_argmins] = (
        np.maximum.reduceat(roles[unsalted_idx[repeated_idx]], starts) == _LEADER
    )
    shared_idx = np.flatnonzero(
        np.repeat(np.maximum.reduceat(doc_ids, starts) != doc_ids[run_argmins], counts)
    )
    shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
    first_idx = np.repeat(run_argmins, counts)[shared_idx]
    join_keys = pa.array(keys[shared_idx], mask=~emit_key[shared_idx])
    shared = pa.table(
        [
            doc_ids[shared_idx],
            positions[shared_idx],
            doc_ids[first_idx],
            positions[first_idx],
            join_keys,
        ],
        column_names,
    )
    return pa.concat_tables([followers, shared])
