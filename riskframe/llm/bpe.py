"""Byte-level BPE tokenizer that orders merges with a hierarchical-bitmap rank queue.

The distinct pre-tokens of a batch are stored in one linked list of tokens, and each adjacent pair is
queued in the bucket for its merge rank. Each bucket is merged in one step, skipping stale entries, so
runtime is nearly linear in the input size, even for multi-megabyte pre-tokens.
"""

import base64
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from riskframe.llm.batches import (
    iter_block_slices,
    iter_slices_by_bytes,
    flatten_to_bytes,
    sizes_to_offsets,
    find_run_starts,
)
from riskframe.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from riskframe.llm.rank_queue import RankQueue
from riskframe.runtime import ship_package, spread
from riskframe.sources import files

BATCH_BYTES = 4 * 2**20

_NO_TOKEN = -1


class Vocabulary:
    """BPE vocabulary indexed by rank. A token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.size = max(ranks.values()) + 1
        self._splitter = PreTokenizer(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        left, right, merged = np.array([*sorted(merges), (self.size, 0, self.size)]).T
        self._pairs = left << 32 | right
        self._merged = merged.astype(np.int32)
        # Flag tokens that can merge with a neighbor to form a lower-ranked token.
        self.undercut = np.zeros(self.size, bool)
        self.undercut[np.concatenate([left[merged < left], right[merged < right]])] = (
            True
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        fields = files.read_bytes(spark, path).split()
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in batched(fields, 2)},
            pattern,
        )

    def merge_ranks(self, left, right) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_TOKEN
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        pre_tokens, counts = self._splitter.split(texts)
        token_ids = (
            _LinkedTokenList(self, pre_tokens.dictionary.cast(pa.binary()))
            .merged()
            .take(pre_tokens.indices)
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(sizes_to_offsets(counts)), token_ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = pc.fill_null(token_ids.values, _NO_TOKEN).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(token_ids.offsets.to_numpy(), tokens), b""
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)


class _LinkedTokenList:
    """Array-backed doubly linked token lists, one per pre-token. The last slot is a no-token sentinel."""

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array):
        data, self.offsets = flatten_to_bytes(pre_tokens)
        self.vocabulary = vocabulary
        self.queue = RankQueue(vocabulary.size)
        self.tokens = np.append(vocabulary.byte_ranks[data], np.int32(_NO_TOKEN))
        self.following = np.arange(1, len(self.tokens) + 1, dtype=np.int32)
        self.preceding = self.following - 2
        self.following[self.offsets[1:] - 1] = self.preceding[self.offsets] = _NO_TOKEN
        # Current queue rank of each position. Its entries in any other bucket are stale.
        self.queued = np.full(len(self.tokens), _NO_TOKEN, np.int32)
        exact_match_ids = pc.fill_null(
            pc.index_in(pre_tokens, vocabulary.tokens), _NO_TOKEN
        ).to_numpy()
        self.tokens[:-1][
            np.repeat(exact_match_ids != _NO_TOKEN, np.diff(self.offsets))
        ] = _NO_TOKEN
        self.tokens[self.offsets[:-1][exact_match_ids != _NO_TOKEN]] = exact_match_ids[
            exact_match_ids != _NO_TOKEN
        ]
        for block in iter_block_slices(len(data), 2**19):
            self._enqueue(np.arange(block.start, block.stop, dtype=np.int32))

    def merged(self) -> pa.ListArray:
        while self.queue:
            rank, positions = self.queue.pop()
            if len(positions := positions[self.queued[positions] == rank]):
                self._merge(rank, np.sort(positions))
        token_positions = np.flatnonzero(self.tokens != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, self.offsets), self.tokens[token_positions]
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merge_ranks(
            self.tokens[positions], self.tokens[self.following[positions]]
        )
        self.queued[positions] = ranks
        self.queue.push(ranks[ranks != _NO_TOKEN], positions[ranks != _NO_TOKEN])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left, deferred = self._mergeable(rank, positions)
        right = self.following[left]
        self.tokens[left], self.following[left] = rank, self.following[right]
        self.tokens[right] = self.queued[right] = _NO_TOKEN
        self.preceding[self.following[left]] = left
        previous = self.preceding[left]
        previous = previous[
            (previous != _NO_TOKEN) & (previous != np.append(_NO_TOKEN, left[:-1]))
        ]
        self._enqueue(
            np.concatenate(
                [left, np.union1d(previous, deferred) if len(deferred) else previous]
            )
        )

    def _mergeable(
        self, rank: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a bucket's sorted positions into those to merge now and those to requeue.

        The result must match sequential BPE, which merges the lowest-ranked, leftmost pair first.
        In a run of overlapping pairs, only alternate pairs merge. If any merge would create a
        lower-ranked pair, only the leftmost pair in each pre-token merges and the rest are deferred.
        """
        selected = positions
        merge_ranks = self.vocabulary.merge_ranks
        if (overlaps := self.following[positions[:-1]] == positions[1:]).any():
            indices = np.arange(len(positions))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            selected = positions[(indices - run_starts) % 2 == 0]
        if self.vocabulary.undercut[rank] and len(selected) > 1:
            next_positions = self.following[self.following[selected]]
            left_tokens = np.where(
                np.append(_NO_TOKEN, next_positions[:-1]) == selected,
                rank,
                self.tokens[self.preceding[selected]],
            )
            new_ranks = np.concatenate(
                [
                    merge_ranks(left_tokens, rank),
                    merge_ranks(rank, self.tokens[next_positions]),
                ]
            )
            if ((new_ranks != _NO_TOKEN) & (new_ranks < rank)).any():
                leftmost = find_run_starts(
                    np.searchsorted(self.offsets, positions, side="right")
                )
                return positions[leftmost], np.delete(positions, leftmost)
        return selected, positions[:0]


def _map_encoded(
    docs: DataFrame, vocabulary: Vocabulary, build_columns: Callable, columns_ddl: str
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the columns that ``build_columns`` derives from the token IDs."""
    ship_package(docs.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices_by_bytes(batch["text"], BATCH_BYTES):
                token_ids = vocabulary.encode(batch["text"][row_slice])
                n_tokens = token_ids.value_lengths().cast(pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": n_tokens,
                        **build_columns(token_ids),
                    }
                )

    texts_df = spread(
        docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    )
    return texts_df.mapInArrow(
        encode_partition, f"doc_id long, n_tokens long, {columns_ddl}"
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row of ``docs`` independently, returning ``doc_id, n_tokens, token_ids``.

    There are no special tokens. Null or empty text produces no tokens, and invalid UTF-8 bytes are
    treated as U+FFFD. Document IDs do not affect the encoding.
    """
    return _map_encoded(
        docs,
        vocabulary,
        lambda token_ids: {"token_ids": token_ids},
        "token_ids array<int>",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id, n_tokens, packed, decoded``.

    ``packed`` holds the token IDs as little-endian 32-bit integers, the format that trainers memory-map.
    """

    def build_columns(token_ids: pa.ListArray) -> dict:
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in token_ids]
        return {"packed": packed, "decoded": vocabulary.decode(token_ids)}

    return _map_encoded(
        docs, vocabulary, build_columns, "packed binary, decoded binary"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null for null input or unknown IDs."""
    ship_package(encoded_df.sparkSession)
    decode_udf = arrow_udf(lambda token_ids: vocabulary.decode(token_ids), "binary")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))
