"""Tests for binary token shards: permutation, lossless round trips and resumable reads."""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df_from_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_sliced_string_array,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm.feistel import FeistelPermutation
from vacancymill.llm.queries import training_sequences
from vacancymill.llm.token_shards import (
    BpeVocabulary,
    WordwiseEncoder,
    open_token_shards,
    read_sequences,
    write_token_shards,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 3 * seed + 1) for seed in range(60)),
    prose(99, 20_000),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return BpeVocabulary.load(spark)


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory) -> Path:
    shard_dir = tmp_path_factory.mktemp("tokens") / "with space"
    write_token_shards(
        add_conflicting_columns(documents(spark, TEXTS)),
        str(shard_dir),
        vocabulary,
        **SMALL_SHARD_OPTIONS,
    )
    return shard_dir


def decode_sequences(sequences_df, vocabulary: BpeVocabulary) -> list[str]:
    rows = sorted(sequences_df.collect(), key=lambda row: row.sequence)
    assert (
        [row.sequence for row in rows]
        == sorted(row.slot for row in rows)
        == [*range(len(rows))]
    )
    token_ids = np.concatenate(
        [np.frombuffer(row.tokens, "<u2")[: row.n_tokens] for row in rows]
    )
    end_positions = np.flatnonzero(token_ids == vocabulary.end_id)
    encoding = vocabulary.encoding()
    return [
        encoding.decode(ids[:-1].tolist())
        for ids in np.split(token_ids, end_positions[:-1] + 1)
    ]


def contents(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1_000, 4_096, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    assert sorted(permutation.forward(values)) == list(values)
    assert list(permutation.backward(permutation.forward(values))) == list(values)


def test_permutation_is_pseudorandom_and_depends_on_key():
    values = np.arange(10_000)
    first, second = (FeistelPermutation(10_000, key).forward(values) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([values, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    large_permutation = FeistelPermutation(10**15, "a")
    assert list(
        large_permutation.backward(large_permutation.forward([0, 10**15 - 1]))
    ) == [0, 10**15 - 1]


def test_wordwise_encoding_matches_full_text_encoding(vocabulary):
    encoder = WordwiseEncoder(vocabulary)
    reference_encoder = vocabulary.encoding()
    fragments = [*"   \n\t\x1c\x85\xa0\u2003\u3000é語1.", "'s", "the", "<|endoftext|>"]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join), min_size=1, max_size=5
        )
    )
    @settings(max_examples=1_000, deadline=None, database=None)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(make_sliced_string_array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == list(map(reference_encoder.encode_ordinary, texts))

    assert_encodings_match()


def test_shards_store_each_text_once_in_fixed_size_records(spark, vocabulary, written):
    shards = open_token_shards(spark, str(written))
    assert decode_sequences(read_sequences(spark, shards), vocabulary) == [
        text or "" for text in TEXTS
    ]
    shard_contents = contents(written)
    assert len(shard_contents) == shards.n_shards > 5 and {
        len(data) for data in shard_contents[:-1]
    } == {100 * 128}
    index_rows = spark.read.parquet(str(written / "index")).orderBy("shard").collect()
    assert [row.sha256 for row in index_rows] == [
        hashlib.sha256(data).hexdigest() for data in shard_contents
    ]


@pytest.mark.parametrize("slot", [0, 99, 100, 345])
def test_read_resumes_from_any_slot(spark, written, slot):
    shards = open_token_shards(spark, str(written))
    expected_bytes = b"".join(contents(written))[slot * 128 :]
    assert (
        b"".join(records.tobytes() for records in shards.read(slot)) == expected_bytes
    )
    rows = read_sequences(spark, shards, slot).orderBy("slot").collect()
    assert b"".join(row.tokens for row in rows) == expected_bytes


@pytest.mark.usefixtures("tiny_slices")
def test_shards_are_independent_of_partitioning(spark, vocabulary, written, tmp_path):
    repartitioned_df = documents(spark, TEXTS).repartition(7, "text")
    write_token_shards(
        repartitioned_df, str(tmp_path / "again"), vocabulary, **SMALL_SHARD_OPTIONS
    )
    assert contents(tmp_path / "again") == contents(written)


def test_writes_all_rows_with_duplicate_or_null_ids(spark, vocabulary, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "b"), (1, "c"), (None, "d"), (None, None)]
    docs_df = create_df_from_tuples(spark, "doc_id bigint, text string", rows)
    shards = write_token_shards(
        docs_df, str(tmp_path / "odd"), vocabulary, **SMALL_SHARD_OPTIONS
    )
    assert sorted(decode_sequences(read_sequences(spark, shards), vocabulary)) == [
        "",
        *"aabcd",
    ]


def test_write_raises_if_output_directory_exists(spark, vocabulary, written):
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, ["new"]), str(written), vocabulary)


def test_fixture_documents_round_trip(spark, vocabulary, supplied):
    texts = [
        row["text"]
        for row in sorted(read_fixture_rows(supplied), key=lambda row: row["doc_id"])
    ]
    assert decode_sequences(training_sequences(spark, supplied), vocabulary) == texts
