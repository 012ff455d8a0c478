"""Exact substring deduplication across documents, using sharded suffix arrays.

Identical byte windows have the same anchor (minimizer): the minimum hash of their fixed-length substrings.
A window whose anchor appears in no other document cannot be a duplicate. The remaining windows are grouped
into passages and assigned to a cell keyed by their anchor's first occurrence, so identical windows are
always colocated. A suffix array is then built for each shard of cells, and runs of suffixes with a long
common prefix identify exactly which windows are duplicates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskframe.llm import spill
from riskframe.llm.batches import (
    iter_block_slices,
    enumerate_runs,
    flatten_to_bytes,
    sizes_to_offsets,
    get_run_lengths,
    find_run_starts,
)
from riskframe.llm.frames import (
    doc_join_key,
    materialize_for_join,
    materialize,
    get_shuffle_partitions,
)
from riskframe.llm.induced_sort import build_suffix_array
from riskframe.llm.shared_keys import find_shared_keys
from riskframe.runtime import ship_package, spread

SHARD_BYTES = 2 * 2**20
# Cells whose distinct passages exceed this size are repartitioned using longer anchors.
CELL_BYTES = 64 * 2**20
# A cell covers this many windows of the first document containing it; a passage has at most twice as many.
WINDOWS_PER_CELL = 512
SCAN_BYTES = 2**15

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_DOC_KEY_TYPE = "struct<doc_id: long, version: long>"
_PASSAGE_SCHEMA = f"doc {_DOC_KEY_TYPE}, start long, length long, cell long, digest binary, bytes binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"

BatchIterator = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, removed, kept`` for each row of ``docs``.

    A byte is removed if it lies in a substring of ``length`` bytes (at most 254) that also occurs in the
    original text of a document with a smaller id. ``removed`` lists the maximal removed spans as
    ``start, end``, and ``kept`` holds the remaining bytes; a span may split a multibyte character. Null
    text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are left unchanged and do not affect other rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    passages, distinct_passages, n_bytes = _rebalance_skewed_cells(
        _find_shared_passages(texts.dropna(), length), length
    )
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // SHARD_BYTES
    )

    def search_shard(batches: BatchIterator) -> BatchIterator:
        return _find_duplicate_spans(batches, length)

    sharded = distinct_passages.withColumn(
        "shard", pmod(xxhash64("cell"), lit(n_shards)).cast("int")
    )
    sharded = sharded.repartitionById(get_shuffle_partitions(docs), "shard").groupBy(
        "shard"
    )
    duplicates = sharded.applyInArrow(
        search_shard, f"cell long, digest binary, first_doc long, repeats {_SPANS_TYPE}"
    )
    # Each distinct passage is suffix-sorted once, for its first document; later documents drop it entirely.
    full_span = array(
        struct(lit(0).cast("long").alias("start"), col("length").alias("end"))
    )
    removed_spans = when(col("doc.doc_id") > col("first_doc"), full_span).otherwise(
        col("repeats")
    )
    spans = passages.join(duplicates, ["cell", "digest"]).select(
        "doc", "start", explode(removed_spans).alias("span")
    )
    absolute_span = struct(
        *(
            (col("start") + col("span")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_set(absolute_span)).alias("spans")
    )
    texts_with_spans = texts.select(doc_join_key(), "text").join(
        materialize(spans_by_doc), "doc", "left"
    )
    output_schema = f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    return texts_with_spans.select("doc.doc_id", "text", "spans").mapInArrow(
        _remove_spans, output_schema
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered_width = 1
    while step := min(covered_width, width - covered_width):
        values = combine(values[:-step], values[step:], step)
        covered_width = covered_width + step
    return values


def _combine_polynomial_hashes(
    head: np.ndarray, tail: np.ndarray, step: int
) -> np.ndarray:
    return head * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64)) + tail


def iter_anchor_runs(
    texts: pa.Array, length: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start offset, window count and anchor of each run of windows sharing an anchor."""
    data, offsets = flatten_to_bytes(texts)
    window_stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    for block in iter_block_slices(len(data) - length + 1, SCAN_BYTES):
        symbols = data[block.start : block.stop + length - 1].astype(
            np.uint64
        ) * np.uint64(_HASH_MULTIPLIER)
        hashes = _sliding_reduce(symbols, anchor_length, _combine_polynomial_hashes)
        min_hashes = _sliding_reduce(
            hashes,
            length - anchor_length + 1,
            lambda head, tail, _: np.minimum(head, tail),
        )
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        for boundaries in (offsets, window_stops):
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [block.start, block.stop]))
                ]
                - block.start
            ] = True
        starts = block.start + np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        runs = (
            rows,
            starts - offsets[rows],
            get_run_lengths(starts, block.stop),
            min_hashes[is_run_start].view(np.int64),
        )
        yield tuple(column[starts < window_stops[rows]] for column in runs)


def _find_shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return the passages whose anchors also occur in another document, each with its assigned cell."""
    anchor_length = (length + 1) // 2

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, offsets, window_counts, anchors in iter_anchor_runs(
            batch["text"], length, anchor_length
        ):
            yield np.stack([anchors, doc_ids[rows], offsets << 32 | window_counts])

    def split_into_passages(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            rows, _ = enumerate_runs(batch["cuts"].value_lengths().to_numpy())
            range_fields = (
                field.to_numpy() for field in batch["cuts"].flatten().flatten()
            )
            yield from _extract_passages(batch, rows, *range_fields, length)

    (n_bytes,) = texts.agg(F.sum(F.length("text"))).first()
    shared_runs = find_shared_keys(
        spread(texts),
        extract_anchors,
        2 * (n_bytes or 0) // (length - anchor_length + 2),
    )
    cell = xxhash64(
        "first_doc", expr(f"shiftright(first_place, 32) div {WINDOWS_PER_CELL}")
    )
    partitioned_runs = shared_runs.select(
        "doc_id", "place", cell.alias("cell")
    ).repartition("doc_id")
    passage_ranges = partitioned_runs.sortWithinPartitions(
        "doc_id", "place"
    ).mapInArrow(
        _merge_adjacent_runs,
        "doc_id long, cuts array<struct<offset: long, windows: long, cell: long>>",
    )
    texts_with_ranges = texts.join(materialize(passage_ranges), "doc_id")
    full_texts = texts_with_ranges.select(
        doc_join_key(), lit(0).alias("start"), col("text").alias("bytes"), "cuts"
    )
    return full_texts.mapInArrow(split_into_passages, _PASSAGE_SCHEMA)


def _merge_adjacent_runs(batches: BatchIterator) -> BatchIterator:
    """Merge adjacent runs in the same cell so that their overlapping bytes are shuffled only once."""
    for batch in batches:
        doc_ids, packed_runs, cells = (column.to_numpy() for column in batch.columns)
        starts = packed_runs >> 32
        ends = (packed_runs >> 32) + (packed_runs & 0xFFFFFFFF)
        extends_previous = (
            (doc_ids[1:] == doc_ids[:-1])
            & (cells[1:] == cells[:-1])
            & (starts[1:] <= ends[:-1])
        )
        run_starts = np.flatnonzero(np.append(True, ~extends_previous))
        window_counts = np.maximum.reduceat(ends, run_starts) - starts[run_starts]
        max_windows = 2 * WINDOWS_PER_CELL
        run_ids, chunk_ids = enumerate_runs(-(-window_counts // max_windows))
        run_starts = run_starts[run_ids]
        chunk_offsets = chunk_ids * max_windows
        fields = (
            starts[run_starts] + chunk_offsets,
            np.minimum(window_counts[run_ids] - chunk_offsets, max_windows),
            cells[run_starts],
        )
        ranges = pa.StructArray.from_arrays(fields, ["offset", "windows", "cell"])
        doc_starts = find_run_starts(doc_ids[run_starts])
        ranges_by_doc = pa.ListArray.from_arrays(
            np.append(doc_starts, len(run_starts)), ranges
        )
        yield pa.record_batch(
            {"doc_id": doc_ids[run_starts[doc_starts]], "cuts": ranges_by_doc}
        )


def _extract_passages(
    batch: pa.RecordBatch, rows, offsets, window_counts, cells, length: int
) -> BatchIterator:
    """Slice passages out of a batch with the columns ``doc, start, bytes``.

    Texts with the same id also receive each other's ranges. These are clipped to the text's bounds and
    do not affect the result.
    """
    data, row_offsets = flatten_to_bytes(batch["bytes"])
    starts = row_offsets[rows] + offsets
    ends = np.minimum(starts + window_counts + length - 1, row_offsets[rows + 1])
    valid_indices = np.flatnonzero(ends - starts >= length)
    for indices in (
        valid_indices[block] for block in iter_block_slices(len(valid_indices), 8_192)
    ):
        texts = [
            data[start:end].tobytes()
            for start, end in zip(starts[indices].tolist(), ends[indices].tolist())
        ]
        columns = {
            "doc": batch["doc"].take(rows[indices]),
            "start": batch["start"].to_numpy()[rows[indices]] + offsets[indices],
            "length": ends[indices] - starts[indices],
            "cell": cells[indices],
            "digest": list(map(xxhash.xxh3_128_digest, texts)),
            "bytes": texts,
        }
        yield pa.record_batch(columns)


def _rebalance_skewed_cells(
    passages: DataFrame, length: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split oversized cells; return all passages, the distinct passages, and the latter's size in bytes.

    The final attempt uses the whole window as the anchor, so each new cell holds a single distinct string.
    """
    anchor_lengths = [length - length // 5, length]
    while True:
        passages = materialize(passages)
        first_doc = F.min("doc.doc_id").alias("first_doc")
        distinct_passages = materialize(
            passages.groupBy("cell", "digest", "length", "bytes").agg(first_doc)
        )
        cell_sizes = distinct_passages.groupBy("cell").agg(
            F.sum("length").alias("size")
        )
        total_bytes, max_cell_bytes = cell_sizes.agg(
            F.sum("size"), F.max("size")
        ).first()
        if (max_cell_bytes or 0) <= CELL_BYTES or not anchor_lengths:
            return passages, distinct_passages, total_bytes or 0
        skewed_cells = materialize_for_join(
            cell_sizes.filter(col("size") > CELL_BYTES).select("cell")
        )
        reassigned = _reassign_cells(
            passages.join(skewed_cells, "cell", "left_semi"),
            length,
            anchor_lengths.pop(0),
        )
        passages = reassigned.unionByName(
            passages.join(skewed_cells, "cell", "left_anti")
        )


def _reassign_cells(passages: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def split_by_anchor(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for runs in iter_anchor_runs(batch["bytes"], length, anchor_length):
                yield from _extract_passages(batch, *runs, length)

    return passages.mapInArrow(split_by_anchor, _PASSAGE_SCHEMA)


def _find_duplicate_spans(batches: BatchIterator, length: int) -> BatchIterator:
    """For each passage, find the spans of windows that also occur in a passage of an earlier document."""
    symbols_file = spill.create_spill_file()
    doc_ids_file = spill.create_spill_file()
    with spill.create_spill_file() as metadata_file:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["bytes"])
            # Symbols 1 and 0 are sentinels that terminate each passage and the shard, respectively.
            symbols_file.write(
                np.insert(data.astype(np.uint16) + 2, offsets[1:], 1).tobytes()
            )
            doc_ids_file.write(
                np.repeat(batch["first_doc"].to_numpy(), np.diff(offsets) + 1).tobytes()
            )
            metadata = batch.select(["cell", "digest", "first_doc", "length"])
            metadata_file.write(metadata.serialize())
        symbols_file.write(np.uint16(0).tobytes())
        doc_ids_file.write(np.int64(0).tobytes())
        is_duplicate = _mark_duplicate_windows(
            spill.close_and_memmap(symbols_file, np.uint16),
            spill.close_and_memmap(doc_ids_file, np.int64),
            length,
        )

        metadata_file.seek(0)
        while len(is_duplicate) > 1:
            batch = pa.ipc.read_record_batch(
                pa.ipc.read_message(metadata_file), metadata.schema
            )
            passage_offsets = sizes_to_offsets(batch["length"].to_numpy() + 1)
            positions, is_duplicate = (
                np.flatnonzero(is_duplicate[: passage_offsets[-1]]),
                is_duplicate[passage_offsets[-1] :],
            )
            yield batch.drop_columns("length").append_column(
                "repeats", _windows_to_spans(positions, passage_offsets, length)
            )


def _windows_to_spans(
    at: np.ndarray, passage_offsets: np.ndarray, length: int
) -> pa.ListArray:
    """Convert the window positions ``at`` to spans per passage, skipping windows that overrun a passage."""
    at = at[
        at + length
        < passage_offsets[np.searchsorted(passage_offsets, at, side="right")]
    ]
    run_starts = find_run_starts(at - np.arange(len(at)))
    starts = (
        at[run_starts]
        - passage_offsets[
            np.searchsorted(passage_offsets, at[run_starts], side="right") - 1
        ]
    )
    bounds = starts, starts + get_run_lengths(run_starts, len(at)) + length - 1
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(at[run_starts], passage_offsets), spans
    )


def _mark_duplicate_windows(
    text: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose suffix shares its first ``length`` symbols with a suffix of a smaller doc id."""
    suffixes, lcps = build_suffix_array(text, 258, length)
    is_duplicate = spill.memmap_zeros(len(text), bool)
    blocks = list(iter_block_slices(len(text), 8 * SCAN_BYTES))

    def find_suffix_runs(block: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.append(True, lcps[block][1:] < length))
        suffix_docs = doc_ids[suffixes[block]]
        return suffix_docs, starts, np.minimum.reduceat(suffix_docs, starts)

    # Runs that touch a block boundary are keyed by the suffix array index at which they start.
    boundary_runs = []
    min_doc_by_run = {}
    last_run = 0
    for block in blocks:
        _, starts, min_docs = find_suffix_runs(block)
        first_run = last_run if lcps[block.start] >= length else block.start
        last_run = block.start + starts[-1] if len(starts) > 1 else first_run
        boundary_runs.append((first_run, last_run))
        for run, doc_id in ((first_run, min_docs[0]), (last_run, min_docs[-1])):
            min_doc_by_run[run] = min(doc_id, min_doc_by_run.get(run, doc_id))
    for block, (first_run, last_run) in zip(blocks, boundary_runs):
        suffix_docs, starts, min_docs = find_suffix_runs(block)
        min_docs[0], min_docs[-1] = min_doc_by_run[first_run], min_doc_by_run[last_run]
        is_duplicate[
            suffixes[block][
                suffix_docs
                > np.repeat(min_docs, get_run_lengths(starts, len(suffix_docs)))
            ]
        ] = True
    return is_duplicate


def _remove_spans(batches: BatchIterator) -> BatchIterator:
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["text"])
        rows, _ = enumerate_runs(batch["spans"].value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            offsets[rows] + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()
        )
        is_new_span = np.ones(len(rows), bool)
        is_new_span[1:] = (rows[1:] != rows[:-1]) | (
            starts[1:] > np.maximum.accumulate(ends)[:-1]
        )
        rows, starts, ends = (
            rows[is_new_span],
            starts[is_new_span],
            np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = pa.py_buffer(
            data[np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)]
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_offsets = pa.py_buffer(
            (offsets - sizes_to_offsets(ends - starts)[span_offsets]).astype(np.int32)
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(batch), [None, kept_offsets, kept_bytes]
            ),
        }
        yield pa.record_batch(columns)
