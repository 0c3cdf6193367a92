"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are tokenised in id order, each followed by an end token, and the resulting stream is
split into fixed-length sequences. A keyed permutation assigns each sequence a slot, and each shard
file holds a contiguous range of slots. All records have the same stride, so a reader can scan the
files sequentially and resume at any slot with a single seek.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancymill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    utf8_bytes,
    sanitize_text,
)
from vacancymill.llm.feistel import FeistelPermutation
from vacancymill.llm.pieces import read_tokenizer_file
from vacancymill.operators import ordered
from vacancymill.operators.staging import materialize, materialize_with_metrics
from vacancymill.sources import files

# Pre-tokenisation regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), [*b"\t\n\v\f\r \xc2\xe1\xe2\xe3"])

_SLICE_BYTES = 8 * 2**20
_LAYOUT_FILE = "layout.json"
_MAX_WRITE_TASKS = 100_000
_SEQUENCES_PER_READ = 512
# Zstandard levels for the long runs staged for counting and the short chunks shuffled afterwards.
_RUN_COMPRESSION, _PIECE_COMPRESSION = 7, 3


@dataclass(frozen=True)
class BpeVocabulary:
    """A byte-level BPE vocabulary from a rank file. The id after the last rank is the end token."""

    rank_file: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> BpeVocabulary:
        return cls(read_tokenizer_file(spark, path, "byte_bpe_multi_50k.tiktoken"))

    @property
    def end_id(self) -> int:
        return max(map(int, self.rank_file.split()[1::2])) + 1

    def encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class WordwiseEncoder:
    """A BPE encoder that encodes each distinct word once, with the same ids as whole-text encoding.

    The split pattern always starts a new match at a space followed by non-whitespace, so a text
    can be split there and the resulting words concatenated in any order.
    """

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        self._encoding = vocabulary.encoding()
        self._token_bytes = np.zeros(vocabulary.end_id, np.int64)
        for token in self._encoding.token_byte_values():
            self._token_bytes[self._encoding.encode_single_token(token)] = len(token)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = utf8_bytes(texts)
        is_word_start = np.zeros(len(data) + 2, bool)
        is_word_start[: len(data[1:])] = (
            data[:-1] == ord(" ")
        ) & ~_IS_WHITESPACE_LEAD_BYTE.take(data[1:])
        is_word_start[text_offsets - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        unique_segments = segments.dictionary
        segment_ids = segments.indices.to_numpy()

        is_word = np.zeros(len(unique_segments), bool)
        is_word[segment_ids] = is_word_start[boundaries[:-1]]
        word_bytes, word_offsets = utf8_bytes(unique_segments.filter(is_word))
        prefixes = unique_segments.filter(~is_word).to_pylist()
        word_tokens, *prefix_tokens = map(
            self._ids_of, [word_bytes.tobytes(), *prefixes]
        )
        tokens_per_word = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[word_tokens]), word_offsets
            )
        )
        lengths = np.concatenate(
            [tokens_per_word, np.fromiter(map(len, prefix_tokens), np.int64)]
        )

        segment_ids = np.argsort(np.argsort(~is_word, kind="stable")).take(segment_ids)
        token_indices = concat_ranges(
            lengths_to_offsets(lengths).take(segment_ids), lengths.take(segment_ids)
        )
        offsets = lengths_to_offsets(lengths.take(segment_ids))[
            np.searchsorted(boundaries, text_offsets)
        ]
        return (
            np.concatenate([word_tokens, *prefix_tokens]).take(token_indices),
            offsets,
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        return self._encoding.encode_to_numpy(text.decode(), disallowed_special=())


@dataclass(frozen=True)
class TokenShards:
    """A sharded corpus. Sequence ``n`` of the token stream is at slot ``permutation.forward(n)``.

    ``folder`` contains the shards, ``index`` (Parquet: each shard's range and SHA-256) and a JSON
    file of these fields, which is written last. The final sequence is padded with ``end_id``.
    """

    folder: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, shard: int) -> tuple[FileSystem, str]:
        file_system, path = FileSystem.from_uri(quote(self.folder, safe=":/@"))
        return file_system, f"{path}/shard-{shard:08d}.bin"

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``start:stop`` as 2-D batches. Does not require Spark."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, record_index = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * self.sequences_per_shard)
            file_system, path = self.locate(shard)
            with file_system.open_input_file(path) as file:
                file.seek(record_index * self.stride)
                while count := min(_SEQUENCES_PER_READ, shard_stop - start):
                    data = np.frombuffer(file.read(count * self.stride), self.dtype)
                    yield data.reshape(count, self.sequence_length)
                    start += count


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: BpeVocabulary,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenShards:
    """Write ``docs`` as token shards to a new ``folder``, which all executors must have access to.

    Output is deterministic and independent of input partitioning, provided the integer ids are
    unique. Null or empty text produces only an end token, and special-token strings are encoded as
    ordinary text. Rows with duplicate or null ids are all written, but their order in the stream
    is unspecified. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    end_id = vocabulary.end_id
    dtype = "<u2" if end_id < 2**16 else "<u4"
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), sanitize_text(text_column)
    )
    runs = texts.mapInArrow(
        lambda batches: _tokenise_batches(batches, vocabulary, dtype),
        "first_id long, n_tokens long, tokens binary",
    )
    runs, metrics = materialize_with_metrics(
        runs.withColumn("run", F.monotonically_increasing_id()), total=F.sum("n_tokens")
    )
    shards = TokenShards(
        folder=files.qualify_path(spark, folder),
        n_tokens=metrics["total"] or 0,
        sequence_length=sequence_length,
        sequences_per_shard=sequences_per_shard,
        dtype=dtype,
        end_id=end_id,
        key=key,
    )

    ordered_runs = ordered.OrderedGroups.of(
        runs.drop("tokens"), [], ["first_id", "run"]
    )
    end_offsets = ordered_runs.with_measures(end=ordered.running_sum("n_tokens")).rows
    runs_with_offsets = runs.join(
        materialize(end_offsets.selectExpr("run", "end - n_tokens AS start")), "run"
    )
    chunks = runs_with_offsets.select("start", "tokens").mapInArrow(
        lambda batches: _split_into_sequences(batches, shards),
        "slot long, offset long, tokens binary",
    )
    shards_per_task = max(1, -(-shards.n_shards // _MAX_WRITE_TASKS))
    partition_id = F.expr(f"int(slot DIV {sequences_per_shard * shards_per_task}L)")
    partitioned = chunks.repartitionById(
        max(1, -(-shards.n_shards // shards_per_task)), partition_id
    )
    index = partitioned.sortWithinPartitions("slot", "offset").mapInArrow(
        lambda batches: _write_partition_shards(batches, shards),
        "shard long, first_slot long, n_sequences long, sha256 string",
    )
    index.write.parquet(f"{shards.folder}/index")
    layout = {name: value for name, value in asdict(shards).items() if name != "folder"}
    files.create_text_file_atomically(
        spark, f"{shards.folder}/{_LAYOUT_FILE}", json.dumps(layout)
    )
    return shards


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: BpeVocabulary, dtype: str
) -> Iterator[pa.RecordBatch]:
    """Tokenise documents into one row per run of consecutive ids.

    Runs are contiguous in the stream, so each needs only one offset. Id-sorted input has few runs.
    """
    encoder = WordwiseEncoder(vocabulary)
    end_id = vocabulary.end_id
    compressor = zstandard.ZstdCompressor(_RUN_COMPRESSION)
    for batch in batches:
        for row_slice in iter_slices(batch[1], _SLICE_BYTES):
            doc_ids = batch[0][row_slice].fill_null(2**63 - 1).to_numpy()
            run_starts = np.append(0, np.flatnonzero(np.diff(doc_ids) != 1) + 1)
            tokens, offsets = encoder.encode(batch[1][row_slice])
            stream = np.insert(tokens.astype(dtype), offsets[1:], end_id)
            runs = np.split(stream, (offsets[run_starts] + run_starts)[1:])
            yield pa.record_batch(
                {
                    "first_id": doc_ids[run_starts],
                    "n_tokens": [len(run) for run in runs],
                    "tokens": [compressor.compress(run.tobytes()) for run in runs],
                }
            )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    """Split runs at sequence boundaries and assign each chunk to its sequence's slot."""
    compressor = zstandard.ZstdCompressor(_PIECE_COMPRESSION)
    length = shards.sequence_length
    for batch in batches:
        for row_slice in iter_slices(batch["tokens"]):
            positions, chunks = [], []
            for run in batch[row_slice].to_pylist():
                tokens = np.frombuffer(
                    zstandard.decompress(run["tokens"]), shards.dtype
                )
                boundaries = [
                    0,
                    *range(length - run["start"] % length, len(tokens), length),
                    len(tokens),
                ]
                positions += [run["start"] + boundary for boundary in boundaries[:-1]]
                chunks += [
                    compressor.compress(tokens[a:b].tobytes())
                    for a, b in pairwise(boundaries)
                ]
            sequence_ids, offsets = np.divmod(positions, length)
            slots = shards.permutation.forward(sequence_ids)
            yield pa.record_batch({"slot": slots, "offset": offsets, "tokens": chunks})


def _write_partition_shards(
    batches: Iterator[pa.RecordBatch], shards: TokenShards
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(
        chunks, lambda chunk: chunk["slot"] // shards.sequences_per_shard
    ):
        yield pa.RecordBatch.from_pylist([_write_shard(shards, shard, shard_chunks)])


def _write_shard(shards: TokenShards, shard: int, chunks: Iterable[dict]) -> dict:
    """Write one shard atomically and return its index entry. Retries are idempotent."""
    file_system, path = shards.locate(shard)
    temp_path = f"{path}.{uuid4().hex}.draft"
    padding = np.full(shards.sequence_length, shards.end_id, shards.dtype).tobytes()
    decompressor = zstandard.ZstdDecompressor()
    digest = hashlib.sha256()
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for _, slot_chunks in groupby(chunks, itemgetter("slot")):
            record = b"".join(
                decompressor.decompress(chunk["tokens"]) for chunk in slot_chunks
            )
            record += padding[len(record) :]
            file.write(record)
            digest.update(record)
            count += 1
    file_system.move(temp_path, path)
    return {
        "shard": shard,
        "first_slot": shard * shards.sequences_per_shard,
        "n_sequences": count,
        "sha256": digest.hexdigest(),
    }


def open_token_shards(spark: SparkSession, folder: str) -> TokenShards:
    """Open a corpus that has been fully written by :func:`write_token_shards`."""
    layout = json.loads(files.read_text(spark, f"{folder}/{_LAYOUT_FILE}"))
    return TokenShards(files.qualify_path(spark, folder), **layout)


def read_sequences(
    spark: SparkSession, shards: TokenShards, from_slot: int = 0
) -> DataFrame:
    """Read records starting at ``from_slot``: ``slot``, ``shard``, ``byte_offset``, ``sequence``
    (index in the token stream), ``n_tokens`` (excluding padding) and ``tokens`` (raw bytes).
    """
    per_shard = shards.sequences_per_shard
    length = shards.sequence_length

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch[0].to_pylist()):
            slot = max(from_slot, shard * per_shard)
            for records in shards.read(slot, (shard + 1) * per_shard):
                slots = np.arange(slot, slot + len(records))
                slot = slot + len(records)
                tokens = [record.tobytes() for record in records]
                sequence_ids = shards.permutation.backward(slots)
                yield pa.record_batch(
                    {"slot": slots, "sequence": sequence_ids, "tokens": tokens}
                )

    n_partitions = max(1, min(shards.n_shards, _MAX_WRITE_TASKS))
    shard_ids = spark.range(
        from_slot // per_shard, shards.n_shards, numPartitions=n_partitions
    )
    return shard_ids.mapInArrow(
        read_shards, "slot long, sequence long, tokens binary"
    ).selectExpr(
        "slot",
        f"slot DIV {per_shard} AS shard",
        f"slot % {per_shard} * {shards.stride} AS byte_offset",
        "sequence",
        f"least({length}, {shards.n_tokens}L - sequence * {length}) AS n_tokens",
        "tokens",
    )
