"""SentencePiece encoding with the N-best segmentations of each full text, and decoding.

A text's lattice splits into independent chunks wherever no piece can span two adjacent bytes, which
is about once per word. A task solves each distinct chunk once. The N-best segmentations of the full
text can differ from the best only in the N - 1 chunks with the smallest score gap between their
best and second-best paths, so only those are searched further.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vacancymill.functions.base import ColumnOrName, as_column
from vacancymill.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    struct_array,
    utf8_bytes,
)
from vacancymill.llm.lattice import NO_RUNNER_UP, Lattices, PieceTrie

_UNITS_PER_NAT = 2**20
# Per-character byte fallback penalty relative to the least likely piece, in nats.
_FALLBACK_PENALTY = 10
_SLICE_BYTES = 2**20
_ROWS_DECODED_AT_ONCE = 256
# Serialized normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}.
# Appending it to a model's protobuf overrides those two fields.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# An uppercase letter, a ligature, and an accent in composed and decomposed form.
_NORMALISATION_PROBE = "A\ufb01\u00e9e\u0301"

_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODING_DDL = (
    "ids array<int>, score double, alternatives "
    "array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"
)


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a tokenizer file, defaulting to ``default_name`` under ``TOKENIZER_DIR``.

    Plain paths are read from the driver's local filesystem, and URIs are read through Spark.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary. ``joins`` flags the byte pairs that can occur within a piece.

    If ``merger`` is set, the pieces produced by its BPE merges have zero cost at those positions.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: PieceTrie
    joins: np.ndarray
    adds_space: bool
    merger: SentencePieceProcessor | None = None

    def encode(self, texts: pa.Array, n_best: int) -> pa.Array:
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        chunks, text_offsets = self._stretches(texts)
        distinct_chunks = chunks.dictionary
        zero_cost_ids = (
            None if self.merger is None else self._merged_pieces(distinct_chunks)
        )
        lattices = Lattices(
            *utf8_bytes(distinct_chunks),
            self.trie,
            self.scores,
            self.byte_ids,
            zero_cost_ids,
        )
        chunk_ids = chunks.indices.to_numpy().astype(np.intp)
        lengths = np.diff(lattices.offsets).take(chunk_ids)
        ids = lattices.ids.take(
            concat_ranges(lattices.offsets.take(chunk_ids), lengths)
        )
        chunk_offsets = lengths_to_offsets(lengths)
        best_scores = sum_segments(lattices.best.take(chunk_ids), text_offsets)
        score_gaps = lattices.regret.take(chunk_ids)

        @cache
        def get_alternative_paths(chunk_id: int) -> list[tuple[int, list[int]]]:
            best_path = lattices.ids[
                lattices.offsets[chunk_id] : lattices.offsets[chunk_id + 1]
            ].tolist()
            other_paths = (
                (score, path)
                for score, path in lattices.paths(chunk_id)
                if path != best_path
            )
            best_score = int(lattices.best[chunk_id])
            return [
                (best_score - score, path)
                for score, path in islice(other_paths, n_best - 1)
            ]

        alternatives = []
        for best_score, (low, high) in zip(
            best_scores.tolist(), pairwise(text_offsets.tolist()), strict=True
        ):
            beam = [(0, [])]
            for position in low + _smallest_k_indices(score_gaps[low:high], n_best - 1):
                start, end = (
                    chunk_offsets[position : position + 2] - chunk_offsets[low]
                ).tolist()
                beam += [
                    (cost + extra_cost, [*edits, (start, end, path)])
                    for cost, edits in beam
                    for extra_cost, path in get_alternative_paths(
                        chunk_ids.item(position)
                    )
                ]
                beam = sorted(beam)[:n_best]
            alternatives.append(
                [
                    ((best_score - cost) / _UNITS_PER_NAT, path_edits)
                    for cost, path_edits in beam[1:]
                ]
            )
        return struct_array(
            ids=list_array(ids, chunk_offsets[text_offsets]),
            score=best_scores / _UNITS_PER_NAT,
            alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
        )

    def _stretches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at boundaries no piece can span. Return the chunks and per-text offsets."""
        data, offsets = utf8_bytes(texts)
        if self.adds_space:
            is_non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _merged_pieces(self, chunks: pa.Array) -> np.ndarray:
        """Return the id of the BPE piece that starts at each byte of the chunks, or -1 if none."""
        # The model would read its whitespace marker as a space. U+FFFF has the same byte length and never merges.
        texts = pc.replace_substring(
            chunks.cast(pa.large_string()), "▁", "\uffff"
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self.merger.encode, texts)), np.int32)
        starts = lengths_to_offsets(
            pc.binary_length(self.spellings).to_numpy().take(ids)
        )
        ids_by_offset = np.full(starts[-1], -1, np.int32)
        ids_by_offset[starts[:-1]] = ids
        return ids_by_offset

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = utf8_bytes(self.spellings.take(lookup_ids))
        offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        prefix = b" " if self.adds_space else b""
        texts = [
            data[start:end].tobytes().removeprefix(prefix).decode(errors="replace")
            for start, end in pairwise(offsets.tolist())
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


def _smallest_k_indices(score_gaps: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest score gaps, breaking ties by lowest index."""
    if not k:
        return np.empty(0, np.intp)
    threshold = (
        np.partition(score_gaps, k - 1)[k - 1] if len(score_gaps) > k else NO_RUNNER_UP
    )
    indices = np.flatnonzero(score_gaps <= min(threshold, NO_RUNNER_UP // 4))
    return np.sort(indices[np.argsort(score_gaps[indices], kind="stable")[:k]])


def load_vocabulary(
    spark: SparkSession, path: str | None = None, follow_merges: bool = False
) -> PieceVocabulary:
    """Load a SentencePiece model, which must have byte fallback enabled.

    A unigram model's scores are log-probabilities and are used unchanged. A BPE model only ranks
    its pieces, so their probabilities are derived from the ranks using Zipf's law. Its best path
    is then a valid encoding for any decoder of the model, but may differ from the result of
    applying the merges in order.

    A language model served with a BPE tokenizer needs the exact BPE ids: ``follow_merges`` makes
    those the best path, with score 0, and penalises alternatives for the pieces that differ.
    """
    serialized = read_tokenizer_file(spark, path, "piece_bpe_32k.model")
    vocabulary = _parse_model(serialized)
    return (
        replace(vocabulary, merger=_build_raw_processor(serialized))
        if follow_merges
        else vocabulary
    )


def _build_raw_processor(serialized: bytes) -> SentencePieceProcessor:
    """Build a processor with whitespace handling disabled, so that it can encode any substring."""
    model = SentencePieceProcessor(model_proto=serialized + _PRESERVE_WHITESPACE_SPEC)
    if model.decode(model.encode(_NORMALISATION_PROBE)) != _NORMALISATION_PROBE:
        raise ValueError(
            "the model normalises text, so its merges cannot be followed exactly"
        )
    return model


@cache
def _parse_model(serialized: bytes) -> PieceVocabulary:
    model = SentencePieceProcessor(model_proto=serialized)
    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(map(model.is_byte, byte_ids.tolist())):
        raise ValueError(
            "the model has no byte fallback, so it cannot encode every text"
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    piece_to_id = {
        model.id_to_piece(i).replace("▁", " ").encode(): i for i in normal_ids
    }
    normal_scores = np.array([model.get_score(i) for i in normal_ids])
    if (normal_scores == np.round(normal_scores)).all():
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        normal_scores = np.log(zipf_weights / zipf_weights.sum())
    scores = np.zeros(len(model))
    scores[normal_ids] = normal_scores
    # Apply the fallback cost once per character, on its UTF-8 lead byte.
    is_continuation = np.arange(256) >> 6 == 0b10
    scores[byte_ids[~is_continuation]] = normal_scores.min() - _FALLBACK_PENALTY

    can_join = np.zeros((256, 256), bool)
    can_join[:, is_continuation] = True
    for left, right in {pair for piece in piece_to_id for pair in pairwise(piece)}:
        can_join[left, right] = True

    # The extra last entry is the placeholder for all out-of-vocabulary ids.
    id_to_piece = [b""] * len(model) + ["\ufffd".encode()]
    id_to_piece[model.unk_id()] = id_to_piece[-1]
    for piece, piece_id in [
        *piece_to_id.items(),
        *((bytes([b]), i) for b, i in enumerate(byte_ids)),
    ]:
        id_to_piece[piece_id] = piece
    return PieceVocabulary(
        spellings=pa.array(id_to_piece, pa.large_binary()),
        scores=np.round(scores * _UNITS_PER_NAT).astype(np.int64),
        byte_ids=byte_ids,
        trie=PieceTrie.of(piece_to_id),
        joins=can_join.ravel(),
        adds_space=model.encode("a", out_type=str)[0].startswith("▁"),
    )


def encode_pieces(
    text: ColumnOrName, vocabulary: PieceVocabulary, n_best: int = 4
) -> Column:
    """Encode text as a struct of the best ``ids``, log-probability ``score`` and ``alternatives``.

    ``alternatives`` has up to ``n_best - 1`` entries, best first. Each has its ``score`` and its
    ``edits`` relative to ``ids``; see :func:`apply_edits`. Texts are not normalised, so every
    segmentation decodes to exactly the input. Null and empty texts have no ids. Ties are broken
    deterministically, and identical texts get identical results.
    """
    return map_texts(
        text, partial(vocabulary.encode, n_best=n_best), _ENCODING_DDL, _SLICE_BYTES
    )


def apply_edits(ids: ColumnOrName, edits: Column) -> Column:
    """Rebuild an alternative by replacing each ``start:end`` range of ``ids`` with the edit's ids."""

    def splice(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), as_column(ids), splice)


def decode_pieces(ids: ColumnOrName, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of ids to text. A null array returns null.

    Control pieces are skipped. Unknown ids, null ids and invalid UTF-8 decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _ROWS_DECODED_AT_ONCE)
        batches = [id_lists.slice(start, _ROWS_DECODED_AT_ONCE) for start in starts]
        return pa.concat_arrays([vocabulary.decode(batch) for batch in batches])

    return F.arrow_udf(decode, "string")(as_column(ids))


def segment_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_pieces``, the fields of :func:`encode_pieces`, and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text, checked in the same task as encoding.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input yields no rows.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        encoding = vocabulary.encode(texts, n_best)
        decoded = vocabulary.decode(encoding.field("ids"))
        return struct_array(encoding=encoding, round_trip=pc.equal(decoded, texts))

    return_type = f"encoding struct<{_ENCODING_DDL}>, round_trip boolean"
    checked_encoding = map_texts(
        text_column, encode_and_check, return_type, _SLICE_BYTES
    )
    return docs.select(
        F.col(id_column).alias("id"), checked_encoding.alias("checked")
    ).select(
        F.col("id").alias(id_column),
        F.size("checked.encoding.ids").cast("long").alias("n_pieces"),
        "checked.encoding.*",
        "checked.round_trip",
    )
