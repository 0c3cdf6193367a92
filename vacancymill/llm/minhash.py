"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash applies one initial
permutation to the shingles, then ranks them with a second that is circularly shifted by one
position per coordinate. A shingle's ranks for all coordinates are therefore one contiguous array
slice. Signatures are split into LSH bands, and documents that share a band are compared on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.llm.batches import (
    TokenizedTexts,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    mix64,
    struct_array,
)
from vacancymill.llm.bookkeeping import stage_coalesced
from vacancymill.llm.linking import (
    SimilarityMethod,
    TaskSizes,
    cluster_similar_documents,
)
from vacancymill.llm.selection import unique_column_name, filter_by_ids, exclude_ids
from vacancymill.operators.frames import top_n_per_key
from vacancymill.operators.staging import materialize

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    With the default bands, the false negative probability is 5e-6 for a pair at exactly 75%
    similarity and 5e-8 for a pair at 80%. Shingles are compared as 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

        Only ASCII letters are lower-cased. A text shorter than one shingle becomes a single shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.ids]
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        word_counts = np.repeat(words.counts, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            position_hashes = word_hashes.take(starts + position, mode="clip") * (
                position < word_counts
            )
            shingles = mix64(shingles + position_hashes)

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = shingles != np.roll(shingles, 1)
        is_new[offsets[:-1][shingle_counts > 0]] = True
        return shingles[is_new], lengths_to_offsets(sum_segments(is_new, offsets))

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial shingle permutation and the circularly shifted ranking permutation."""
        rng = np.random.RandomState(self.seed)
        return tuple(
            rng.permutation(2**_UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set. Entry ``k`` is the minimum rank at circular shift ``k``."""
        initial_perm, rank_perm = self.permutations
        num_hashes = self.bands * self.band_rows
        shifted_ranks = sliding_window_view(
            np.concatenate([rank_perm, rank_perm[: num_hashes - 1]]), num_hashes
        )
        positions = initial_perm[
            (shingles >> np.uint64(64 - _UNIVERSE_BITS)).astype(np.intp)
        ]
        signatures = np.full((len(offsets) - 1, num_hashes), len(rank_perm), np.int32)
        for signature, (start, end) in zip(
            signatures, pairwise(offsets.tolist()), strict=True
        ):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                ranks = shifted_ranks[
                    positions[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(signature, ranks.min(axis=0), out=signature)
        return signatures

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest, and LSH bucket for every band."""
        shingles, offsets = self.shingle_sets(texts)
        banded = self.signatures(shingles, offsets).astype(np.uint64)
        banded = banded.reshape(len(texts), self.band_rows, self.bands)
        buckets = mix64(np.arange(1, self.bands + 1))
        for row in range(self.band_rows):
            buckets = mix64(buckets + banded[:, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=list_array(
                buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
            ),
        )

    def matcher(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard similarity check over the full shingle sets of ``texts``."""
        shingles, offsets = self.shingle_sets(texts)
        shingle_ids = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        sizes = np.diff(offsets)

        def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            in_probe = np.zeros(len(shingle_ids), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            overlap = sum_segments(in_probe.take(shingle_ids), offsets)[candidates]
            return 100 * overlap >= self.min_percent * (
                sizes[probe] + sizes[candidates] - overlap
            )

        return is_similar


def _find_candidate_ids(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Return the ids of documents that could still match a document in another cluster.

    Shingles found in every member of a cluster and nowhere else cannot contribute to cross-cluster
    overlap. Counting them prunes documents that only share a common passage, in linear time.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = minhash.shingle_sets(texts)
        return list_array(shingles.view(np.int64), offsets)

    docs = docs.select(
        "id",
        "label",
        map_texts("text", compute_shingle_sets, "array<long>").alias("shingles"),
    )
    docs = materialize(docs.withColumn("size", F.size("shingles").cast("long")))
    shingle_stats = docs.select(
        "label", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        F.min("label").alias("label"),
        F.max("label").alias("last"),
        F.count("*").alias("members"),
    )
    exclusive_counts = (
        shingle_stats.where("label = last").groupBy("label", "members").count()
    )
    cluster_sizes = docs.groupBy("label").agg(F.count("*").alias("members"))
    exclusive_counts = stage_coalesced(
        exclusive_counts.join(cluster_sizes, ["label", "members"], "left_semi")
    )
    can_match = f"100 * (size - coalesce(count, 0)) >= {minhash.min_percent} * size"
    return docs.join(exclusive_counts, "label", "left").where(can_match).select("id")


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id reachable through verified matches, and that document is
    the one kept. A null or blank text has no shingles and matches nothing. Rows with the same id
    belong to the same cluster. A row with a null id has no cluster and is kept. Other columns are
    ignored, and empty input returns no rows.
    """

    def compute_sketch(text: Column) -> Column:
        return map_texts(
            text, minhash.sketches, "size long, digest binary, buckets array<long>"
        )

    similarity = SimilarityMethod(
        compute_sketch,
        minhash.matcher,
        lambda candidate_docs: _find_candidate_ids(candidate_docs, minhash),
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    return cluster_similar_documents(texts, similarity, sizes).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("label").alias("component_id"),
        F.equal_null("id", "label").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, with all columns unchanged.

    If several rows share the kept id, keep the one whose text sorts last. Null-id rows are kept.
    """
    clusters = cluster_near_duplicates(docs, minhash, id_column, text_column)
    key = F.col(id_column).cast(docs.schema[id_column].dataType)
    id_stats = clusters.groupBy(key.alias("id")).agg(
        F.expr("any(kept) kept"), F.expr("count(*) n")
    )
    duplicate_ids = stage_coalesced(id_stats.where("NOT kept OR n > 1"))
    repeated_id_docs = filter_by_ids(
        docs, duplicate_ids.where("kept").select("id"), id_column
    )
    rank_column = unique_column_name(docs, "place")
    deduplicated = top_n_per_key(
        repeated_id_docs, [id_column], [F.desc(text_column)], 1, rank_column
    ).drop(rank_column)
    return exclude_ids(docs, duplicate_ids.select("id"), id_column).union(deduplicated)
