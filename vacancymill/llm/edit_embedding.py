"""Text fingerprints that embed edit distance into Hamming distance.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucky (2016). At each step, a random walk
emits the current character, and a coin flip that depends only on the step and that character
decides whether it advances. All texts share the coin flips. Two walks emit the same output while
the texts match, diverge at an edit and eventually resynchronize, so k edits change O(k^2) steps.

A fingerprint samples bits from the steps of several walks. LSH bands of those bits generate
candidates, as in Zhang and Zhang, "EmbedJoin" (2017), which are verified by exact edit distance.

Full-length walks rarely resynchronize once the edit count exceeds the square root of the length.
Extra bands therefore come from many short walks that start at landmarks shared by near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName
from vacancymill.llm.batches import (
    code_points,
    list_array,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
    iter_slices,
    struct_array,
)
from vacancymill.llm.linking import (
    SimilarityMethod,
    TaskSizes,
    cluster_similar_documents,
)

# Walks are vectorized across texts, so larger slices amortize the per-step overhead.
_SLICE_BYTES = 32 * 2**20
_STEPS_PER_CHUNK = 256
# Below this many walks, plain Python is faster than calling NumPy at every step.
_MIN_VECTORIZED_WALKS = 64
_MAX_WALK_LENGTH = 2**34
_PROFILE_BINS = 256
_LANDMARK_SLICE_BYTES = 2**19
_GRAM_LENGTH, _GRAM_BITS = 6, 20


@dataclass(frozen=True)
class EditEmbedding:
    """A seeded CGK embedding. Fingerprints are comparable only if all parameters match."""

    walks: int = 4
    bits_per_walk: int = 128
    bands_per_walk: int = 8
    band_bits: int = 36
    seed: int = 0
    short_bands: int = 64
    walks_per_short_band: int = 3
    short_steps: int = 24

    def __post_init__(self) -> None:
        if self.bits_per_walk % 32 or not 0 < self.band_bits <= min(
            64, self.bits_per_walk
        ):
            raise ValueError(
                "a walk needs a multiple of 32 bits, and a band at most 64 of those"
            )

    @cached_property
    def _samples(self) -> np.ndarray:
        """The bit resampling schedule: rows of (step, walk, bit, random 9-bit mask), sorted by step.

        This is reservoir sampling with shared randomness. Each bit comes from a uniformly chosen
        step regardless of walk length, and walks of similar length sample the same steps.
        """
        rng = np.random.RandomState(self.seed)
        samples = []
        for walk, bit in np.ndindex(self.walks, self.bits_per_walk):
            step = 0
            while step < _MAX_WALK_LENGTH:
                samples.append((step, walk, bit))
                step = int((step + 1) / (1 - rng.random_sample()))
        return np.column_stack([sorted(samples), rng.randint(512, size=len(samples))])

    def coins(self, first_step: int, num_steps: int) -> np.ndarray:
        """Return a mask per step and walk. A walk advances if its masked symbol has odd parity."""
        counters = np.arange(
            first_step * self.walks, (first_step + num_steps) * self.walks, dtype="u8"
        )
        seeded_counters = counters + mix64(np.array([self.seed + 1]))
        return mix64(seeded_counters).astype(np.uint8).reshape(num_steps, self.walks)

    def _legs(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield chunks of walk output, indexed by (step, walk, text). Finished texts emit 0.

        Texts should be sorted longest first, because only trailing finished texts are pruned.
        """
        positions = np.tile(starts, (self.walks, 1))
        for first_step in range(0, _MAX_WALK_LENGTH, _STEPS_PER_CHUNK):
            active = np.flatnonzero(symbols[positions].any(axis=0))
            if not len(active):
                return
            positions = np.ascontiguousarray(positions[:, : active[-1] + 1])
            walk_fn = (
                _walk_vectorized
                if positions.size >= _MIN_VECTORIZED_WALKS
                else _walk_scalar
            )
            yield walk_fn(symbols, positions, self.coins(first_step, _STEPS_PER_CHUNK))

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the sampled bits, indexed by (text, walk, bit)."""
        symbols, offsets = _encode_symbols(texts)
        order = np.argsort(-np.diff(offsets), kind="stable")
        bits = np.zeros((self.walks, self.bits_per_walk, len(texts)), np.uint8)
        pending_samples = self._samples.tolist()[::-1]
        for chunk_index, chunk in enumerate(self._legs(symbols, offsets[order])):
            while pending_samples[-1][0] // _STEPS_PER_CHUNK == chunk_index:
                step, walk, bit, mask = pending_samples.pop()
                emitted = chunk[step % _STEPS_PER_CHUNK, walk]
                sampled_bits = (
                    np.bitwise_count(emitted & mask % 256) + mask // 256
                ) & 1
                np.copyto(
                    bits[walk, bit, : len(emitted)], sampled_bits, where=emitted != 0
                )
        return bits.transpose(2, 0, 1)[np.argsort(order)]

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        packed = np.packbits(self.bits(texts), axis=2)
        return pa.array([row.tobytes().hex() for row in packed], pa.string())

    def _short_bands(self, texts: pa.Array) -> np.ndarray:
        """Return a hash per text and band, combining a few landmarks and their walk output."""
        symbols, offsets = _encode_symbols(texts)
        positions, hashes = _find_landmarks(
            symbols, offsets, self.short_bands * self.walks_per_short_band
        )
        coins = self.coins(0, self.short_steps)[:, :1]
        for emitted in _walk_vectorized(symbols, positions, coins):
            hashes = hashes * np.uint64(257) + emitted
        return mix64(hashes).reshape(len(texts), -1, self.short_bands).sum(axis=1)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's length, digest and one LSH bucket per full-walk or short-walk band."""
        bits = self.bits(texts)
        rng = np.random.RandomState(self.seed + 1)
        powers = np.uint64(1) << np.arange(self.band_bits, dtype=np.uint64)
        bands = [
            bits[:, walk, rng.permutation(self.bits_per_walk)[: self.band_bits]]
            @ powers
            for walk, _ in np.ndindex(self.walks, self.bands_per_walk)
        ]
        short_bands = [
            self._short_bands(texts[part])
            for part in iter_slices(texts, _LANDMARK_SLICE_BYTES)
        ]
        bands.extend(np.concatenate(short_bands).T)
        buckets = mix64(np.column_stack(bands) + mix64(np.arange(1, len(bands) + 1)))
        return struct_array(
            size=pc.utf8_length(texts).cast(pa.int64()),
            digest=pa.array(
                [xxhash.xxh3_128_digest(text.as_buffer()) for text in texts]
            ),
            buckets=list_array(
                buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * len(bands)
            ),
        )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Map code points to symbols 1-255, ending each text with a 0 sentinel that stops a walk."""
    parts = [np.empty(0, np.uint8)]
    lengths = [np.empty(0, np.int64)]
    for part in iter_slices(texts):
        points, offsets = code_points(texts[part])
        parts.append(np.insert((points % 255 + 1).astype(np.uint8), offsets[1:], 0))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(parts), lengths_to_offsets(np.concatenate(lengths))


def _find_landmarks(
    symbols: np.ndarray, offsets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``count`` content-defined positions per text and the hash at each position.

    Each 8-gram is hashed into one of ``count`` bins, and each bin selects the position of its
    minimum hash. Empty bins copy the next non-empty bin, and a text with no 8-gram uses its start.
    """
    padded = np.append(symbols, np.zeros(7, np.uint8))
    hashes = mix64(np.ndarray(len(symbols), "<u8", padded, strides=(1,)))
    rows = lengths_to_segment_ids(np.diff(offsets))
    hashes[np.arange(len(symbols)) + 8 >= offsets[1:][rows]] = 0
    starts = np.flatnonzero(hashes)
    bins = ((hashes[starts] & 0xFFFFFFFF) * count >> 32).astype(np.int64)
    ranks = (hashes[starts] >> 34).astype(np.int64) << 32 | starts
    sentinel = np.iinfo(np.int64).max
    min_ranks = np.full((len(offsets) - 1, count), sentinel)
    np.minimum.at(min_ranks.ravel(), rows[starts] * count + bins, ranks)
    filled_bins = np.where(
        np.tile(min_ranks, 2) < sentinel, np.arange(2 * count), 2 * count
    )
    source_bins = (
        np.minimum.accumulate(filled_bins[:, ::-1], axis=1)[:, ::-1][:, :count] % count
    )
    min_ranks = np.take_along_axis(min_ranks, source_bins, axis=1)
    positions = np.where(
        min_ranks < sentinel, min_ranks & 0xFFFFFFFF, offsets[:-1, None]
    )
    return positions, hashes[positions]


def _walk_vectorized(
    symbols: np.ndarray, places: np.ndarray, coins: np.ndarray
) -> np.ndarray:
    output = np.empty((len(coins), *places.shape), np.uint8)
    for emitted, masks in zip(output, coins[:, :, None], strict=True):
        symbols.take(places, out=emitted, mode="clip")
        places += np.bitwise_count(emitted & masks) & 1
    return output


def _walk_scalar(
    symbols: np.ndarray, places: np.ndarray, coins: np.ndarray
) -> np.ndarray:
    output = np.empty((len(coins), *places.shape), np.uint8)
    text = memoryview(symbols)
    masks = coins.T.tolist()
    for walk, column in np.ndindex(places.shape):
        position = int(places[walk, column])
        emitted = bytearray()
        for mask in masks[walk]:
            symbol = text[position]
            emitted.append(symbol)
            position += (symbol & mask).bit_count() & 1
        places[walk, column], output[:, walk, column] = position, np.frombuffer(
            emitted, np.uint8
        )
    return output


def fingerprint(
    text: ColumnOrName, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Compute a fixed-length hex fingerprint of the whole text; all zeros if it is null or empty."""
    return map_texts(text, embedding.fingerprints, "string", _SLICE_BYTES)


def estimate_similarity(
    left: ColumnOrName, right: ColumnOrName, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Estimate the fraction of steps, from 0 to 1, at which two fingerprints' walks match.

    Corrects for sampled bits matching by chance half the time where the walks differ. Returns null
    if either input is null.
    """
    num_bits = embedding.walks * embedding.bits_per_walk

    def parse_word(column: ColumnOrName, start: int) -> Column:
        return F.conv(F.substring(column, start, 8), 16, 10).cast("long")

    starts = range(1, num_bits // 4, 8)
    distances = (
        F.bit_count(parse_word(left, start).bitwiseXOR(parse_word(right, start)))
        for start in starts
    )
    similarity = 1 - 2 * reduce(add, distances) / num_bits
    return F.when(similarity < 0, 0.0).otherwise(similarity)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits`` using Ukkonen's diagonal method.

    ``frontier`` holds the furthest position in ``left`` reachable with the current edit count on
    each diagonal (offset of ``right`` relative to ``left``). Each edit updates all diagonals at once.
    """
    target_diagonal = len(right) - len(left)
    center = max_edits + 1
    if abs(target_diagonal) > max_edits:
        return False
    padded_left = np.append(left, -1)
    padded_right = np.append(right, -2)
    frontier = np.full(2 * center + 1, -2)
    frontier[center] = _common_prefix_length(left, right)
    for edits in range(1, max_edits + 1):
        if frontier[center + target_diagonal] == len(left):
            return True
        remaining_edits = max_edits - edits
        low = center + max(-edits, target_diagonal - remaining_edits, -len(left))
        high = center + min(edits, target_diagonal + remaining_edits, len(right)) + 1
        diagonals = np.arange(low - center, high - center)
        positions = np.maximum(frontier[low:high], frontier[low + 1 : high + 1]) + 1
        positions = np.maximum(positions, frontier[low - 1 : high - 1])
        positions = np.minimum(positions, np.minimum(len(left), len(right) - diagonals))
        frontier[low:high] = _extend_matches(
            padded_left, padded_right, positions, diagonals
        )
    return bool(frontier[center + target_diagonal] == len(left))


def _extend_matches(
    left: np.ndarray, right: np.ndarray, places: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance each position while the texts match. Each text must end in a unique sentinel."""
    active = np.flatnonzero(left[places] == right[places + diagonals])
    while len(active) > 2:
        places[active] += 1
        positions = places[active]
        still_active = active[left[positions] == right[positions + diagonals[active]]]
        if len(still_active) == len(active):
            break
        active = still_active
    for i in active.tolist():
        places[i] += _common_prefix_length(
            left[places[i] :], right[places[i] + diagonals[i] :]
        )
    return places


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length, start = min(len(left), len(right)), 0
    while start < length:
        stop = min(length, 4 * start + 256)
        mismatches = left[start:stop] != right[start:stop]
        if mismatches[first := int(mismatches.argmax())]:
            return start + first
        start = stop
    return length


def _build_edit_matcher(
    texts: pa.Array, max_edits: int | None, max_share: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher whose length and count filters prune most pairs with no false negatives.

    One edit changes at most four bigram counts and invalidates at most n of the n-grams.
    """
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    rows = lengths_to_segment_ids(lengths)
    bigram_bins = (
        rows[1:] * _PROFILE_BINS + (points[:-1] * 31 + points[1:]) % _PROFILE_BINS
    )
    profiles = np.bincount(
        bigram_bins[rows[1:] == rows[:-1]], minlength=len(texts) * _PROFILE_BINS
    )
    profiles = profiles.reshape(len(texts), -1).astype(np.int32)
    sequences = np.split(points, offsets[1:-1])

    @cache
    def hash_ngrams(row: int) -> np.ndarray:
        count = max(0, lengths[row] - _GRAM_LENGTH + 1)
        hashes = np.zeros(count, np.uint32)
        for shift in range(_GRAM_LENGTH):
            hashes = (hashes + sequences[row][shift : shift + count]) * np.uint32(
                0x9E3779B1
            )
        return hashes >> 32 - _GRAM_BITS

    in_probe = np.zeros(2**_GRAM_BITS, bool)

    def match_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        max_lengths = np.maximum(lengths[candidates], lengths[probe])
        edit_limits = (max_share * max_lengths).astype(int).clip(0, max_edits)
        is_match = np.abs(lengths[candidates] - lengths[probe]) <= edit_limits
        profile_distances = np.abs(
            profiles[candidates[is_match]] - profiles[probe]
        ).sum(axis=1)
        is_match[is_match] = profile_distances <= 4 * edit_limits[is_match]
        in_probe[hash_ngrams(probe)] = True
        for i in np.flatnonzero(is_match):
            candidate = int(candidates[i])
            limit = int(edit_limits[i])
            passes_filter = (
                np.count_nonzero(~in_probe.take(hash_ngrams(candidate)))
                <= _GRAM_LENGTH * limit
            )
            is_match[i] = passes_filter and is_within_edit_distance(
                sequences[probe], sequences[candidate], limit
            )
        in_probe[hash_ngrams(probe)] = False
        return is_match

    return match_candidates


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    max_share: float = 0.1,
    embedding: EditEmbedding = EditEmbedding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's integer id, ``n_chars`` and ``class_id`` (its cluster's minimum id).

    Texts are linked if they share an LSH band and their edit distance is at most ``max_share`` of
    the longer length, capped at ``max_edits`` if set. There are no false positives. Recall is near
    complete, but drops when scattered single-character typos affect more than 5% of a text.

    Null and empty texts never match. Rows with the same id share a cluster, and rows with a null id
    have no cluster. Other columns are ignored, and empty input returns no rows.
    """

    def compute_sketch(text: Column) -> Column:
        return_type = "size long, digest binary, buckets array<long>"
        return map_texts(text, embedding.sketches, return_type, _SLICE_BYTES)

    method = SimilarityMethod(
        compute_sketch, lambda texts: _build_edit_matcher(texts, max_edits, max_share)
    )
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    return cluster_similar_documents(texts_df, method, TaskSizes()).toDF(
        id_column, "n_chars", "class_id"
    )
