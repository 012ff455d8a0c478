"""Near-duplicate detection using b-bit MinHash and a multi-index Hamming join.

By the pigeonhole principle, two signatures that differ in at most ``radius`` positions have a chunk
with at most ``errors`` mismatches. Masking every combination of ``errors`` positions in each chunk
therefore gives them at least one common join key. Signatures within the radius form candidate
clusters, and every edge inside a cluster is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    struct,
)

from riskframe.llm.batches import (
    iter_block_slices,
    flatten_to_bytes,
    sizes_to_offsets,
    find_run_starts,
)
from riskframe.llm.frames import materialize_for_join, materialize
from riskframe.llm.graph import connected_components
from riskframe.llm.shared_keys import find_shared_keys
from riskframe.llm.tiles import find_spanning_edges
from riskframe.runtime import ship_package, spread

# Size limits for one part of a group. A task compares at most about two parts at a time.
PART_ROWS = 512
PART_BYTES = 4 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings: shingles of ``words`` words and a Jaccard similarity threshold of ``percent`` percent.

    A signature has ``chunks`` chunks of ``chunk_size`` 8-bit MinHash values. With the defaults, 47 of 144
    may differ; the false negative rate is 1 in 8,000 at similarity 0.8 and negligible at 0.85.
    """

    words: int = 5
    percent: int = 80
    chunks: int = 24
    chunk_size: int = 6
    errors: int = 1
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.errors < self.chunk_size <= 6 or self.n_keys >= 2**15:
            raise ValueError(
                "A chunk holds up to 6 minima and fewer errors, and all under 32,768 keys."
            )

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def n_keys(self) -> int:
        return self.chunks * len(self._blanks)

    @cached_property
    def _blanks(self) -> np.ndarray:
        position_sets = combinations(range(self.chunk_size), self.errors)
        return np.array(
            [sum(0xFF << 8 * pos for pos in positions) for positions in position_sets],
            np.int64,
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(
                2**32, size=(self.chunks * self.chunk_size, 1), dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        words = (text or b"").lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.words, len(words))
        shingles = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
        for offset in range(width):
            shingles = (
                shingles ^ hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        return shingles[find_run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for block in iter_block_slices(len(shingles), 1_024):
            permuted = self._multipliers * shingles[block].astype(np.uint32)
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER >> np.uint64(56)).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature, with a key for each combination of chunk and mask."""
        chunks = signatures.reshape(
            -1, self.chunks, self.chunk_size
        ) @ 256 ** np.arange(self.chunk_size)
        masked = (chunks[..., None] & ~self._blanks).reshape(-1, self.n_keys)
        return masked | np.arange(self.n_keys) << 48

    def within_radius(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        mismatches = (signatures.take(candidates, axis=0) != signatures[row]).view(
            np.uint8
        )
        return (
            mismatches.sum(axis=1, dtype=np.min_scalar_type(signatures.shape[1]))
            <= self.radius
        )


def find_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle. Rows with a null or blank text, or a null id, match nothing and are kept. Rows that
    share an id count as one document, which can match on any of their texts. Each component is
    identified by its smallest document id, and that document is the one kept.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    signatures = materialize(_compute_signatures(spread(texts), config))
    digest_groups = signatures.filter("digest is not null").groupBy(
        "digest", "signature"
    )
    canonical = materialize(digest_groups.agg(F.min("doc_id").alias("id")))
    exact_edges = materialize(
        signatures.join(canonical, "digest")
        .select("doc_id", "id")
        .filter("doc_id != id")
    )
    candidate_clusters = connected_components(
        find_hamming_edges(canonical.select("id", "signature"), config)
    )
    components = connected_components(
        _find_verified_edges(texts, candidate_clusters, config).union(exact_edges)
    )
    return signatures.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Deduplicate ``docs``, returning the documents that ``find_near_duplicates`` marks as kept."""
    duplicate_ids = materialize_for_join(
        find_near_duplicates(docs, config).filter("not kept").select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _compute_signatures(texts: DataFrame, config: MinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for doc_id, text in zip(*batch.columns):
                shingles = config.shingles(text.as_py())
                sizes.append(len(shingles))
                digests.append(
                    xxhash.xxh3_128_digest(shingles)
                    if sizes[-1] and doc_id.is_valid
                    else None
                )
                signatures.append(config.signature(shingles).tobytes())
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                signatures,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature"]
            )

    return texts.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return flatten_to_bytes(signatures)[0].reshape(len(signatures), -1)


def find_hamming_edges(signatures: DataFrame, config: MinHash) -> DataFrame:
    """Return edges that put any two ``id, signature`` rows within the Hamming radius in the same component."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch["id"].to_numpy()
        matrix = _to_signature_matrix(batch["signature"])
        for block in iter_block_slices(len(ids), 512):
            keys = config.keys(matrix[block]).ravel()
            yield np.stack(
                [keys, np.repeat(ids[block], config.n_keys), np.zeros_like(keys)]
            )

    def build_matcher(tile: pa.Table):
        matrix = _to_signature_matrix(tile["signature"].combine_chunks())
        return lambda row, candidates: config.within_radius(matrix, row, candidates)

    # Merge buckets that have the same first document, since near-duplicates share most of their buckets.
    occurrences = find_shared_keys(
        signatures, extract_keys, signatures.count() * config.n_keys
    )
    buckets = occurrences.select(
        col("first_doc").alias("group"), col("doc_id").alias("id")
    ).distinct()
    members = materialize(buckets.join(signatures, "id"))
    return find_spanning_edges(
        members.withColumn("weight", lit(1 / PART_ROWS)), build_matcher
    )


def _find_verified_edges(
    texts: DataFrame, clusters: DataFrame, config: MinHash
) -> DataFrame:
    def build_matcher(tile: pa.Table):
        shingle_sets = [config.shingles(text.as_py()) for text in tile["text"]]
        signatures = np.stack([config.signature(shingles) for shingles in shingle_sets])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, in_row = np.split(shingle_ids, np.cumsum(sizes)[:-1]), np.zeros(
            len(vocabulary), bool
        )

        def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = config.within_radius(signatures, row, candidates) & (
                sizes[candidates] > 0
            )
            if len(candidates := candidates[is_match]):
                in_row[shingle_sets[row]] = True
                hits = in_row[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                in_row[shingle_sets[row]] = False
                intersection = np.add.reduceat(
                    hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                union = sizes[row] + sizes[candidates] - intersection
                is_match[np.flatnonzero(is_match)] = (
                    100 * intersection >= config.percent * union
                )
            return is_match

        return match_candidates

    ids = explode(array("node", "component")).alias("id")
    assignments = materialize_for_join(
        clusters.select(col("component").alias("group"), ids).distinct()
    )
    weight = least(lit(1.0), greatest(lit(1 / PART_ROWS), length("text") / PART_BYTES))
    members = materialize(
        texts.toDF("id", "text").join(assignments, "id").withColumn("weight", weight)
    )
    return find_spanning_edges(members, build_matcher)
