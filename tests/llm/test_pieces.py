"""Tests for segmentation lattices against exhaustive enumeration and the SentencePiece library."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    prose,
    make_sliced_string_array,
    read_fixture_rows,
    add_conflicting_columns,
)
from vacancymill.llm import pieces
from vacancymill.llm.queries import piece_segmentations


@pytest.fixture(scope="module")
def model_file(spark):
    return pieces.read_tokenizer_file(spark, None, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return pieces.load_vocabulary(spark)


@pytest.fixture(scope="module")
def piece_ids(model_file):
    processor = SentencePieceProcessor(model_proto=model_file)
    return {
        processor.id_to_piece(i).replace("▁", " "): i
        for i in range(259, len(processor))
    }


def list_segmentations(encoding: dict) -> list[list[int]]:
    segmentations = [encoding["ids"]]
    for alternative in encoding["alternatives"]:
        segmentations.append(list(encoding["ids"]))
        for edit in reversed(alternative["edits"]):
            segmentations[-1][edit["start"] : edit["end"]] = edit["ids"]
    return segmentations


@given(texts=st.lists(st.text("the ra\n.é𝒳", max_size=9), min_size=1, max_size=4))
@settings(max_examples=150, deadline=None, database=None)
def test_n_best_matches_exhaustive_enumeration(vocabulary, piece_ids, texts):
    def enumerate_segmentations(suffix: str) -> list[list[int]]:
        if not suffix:
            return [[]]
        heads = [
            (n, [piece_ids[suffix[:n]]])
            for n in range(len(suffix) + 1)
            if suffix[:n] in piece_ids
        ]
        if suffix[0] not in piece_ids:
            heads.append((1, vocabulary.byte_ids[list(suffix[0].encode())].tolist()))
        return [
            head + tail
            for length, head in heads
            for tail in enumerate_segmentations(suffix[length:])
        ]

    def score(ids: list[int]) -> int:
        return int(vocabulary.scores[ids].sum())

    for text, encoding in zip(
        texts,
        vocabulary.encode(make_sliced_string_array(texts), 7).to_pylist(),
        strict=True,
    ):
        candidates, n_best = enumerate_segmentations(
            text and f" {text}"
        ), list_segmentations(encoding)
        assert (
            list(map(score, n_best)) == sorted(map(score, candidates), reverse=True)[:7]
        )
        assert all(ids in candidates for ids in n_best) and len(
            set(map(tuple, n_best))
        ) == len(n_best)
        reported_scores = [
            entry["score"] for entry in (encoding, *encoding["alternatives"])
        ]
        assert reported_scores == [score(ids) / 2**20 for ids in n_best]


def test_unigram_n_best_matches_sentencepiece(spark, model_file, vocabulary, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(model_file)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in list(
        zip(model.pieces, vocabulary.scores / 2**20, strict=True)
    )[259:]:
        piece.score = score
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    unigram_vocabulary = pieces.load_vocabulary(
        spark, (tmp_path / "unigram.model").as_uri()
    )
    texts = [
        "Segmentation of unusual words, naïvely.",
        "Größere Wörter 😀 im Text",
        prose(1, 6),
    ]
    for text, encoding in zip(
        texts,
        unigram_vocabulary.encode(make_sliced_string_array(texts), 5).to_pylist(),
        strict=True,
    ):
        assert list_segmentations(encoding) == processor.nbest_encode(
            text, nbest_size=5
        )


def test_bpe_token_ids_match_sentencepiece(spark, model_file, supplied):
    processor = SentencePieceProcessor(model_proto=model_file)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5_001,
        " " * 99,
        *(row["text"] for row in read_fixture_rows(supplied)),
    ]
    bpe_vocabulary = pieces.load_vocabulary(spark, follow_merges=True)
    rows_by_id = collect_by_key(
        pieces.segment_documents(documents(spark, texts), bpe_vocabulary)
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        row = rows_by_id[doc_id].asDict(recursive=True)
        segmentations = list_segmentations(row)
        assert row["round_trip"] and len(set(map(tuple, segmentations))) == len(
            segmentations
        )
        assert {processor.decode(ids) for ids in segmentations} == {text}
        # SentencePiece treats a literal whitespace marker (U+2581) as a space, which is lossy.
        if "▁" not in text:
            assert row["ids"] == processor.encode(text) and row["score"] == 0
        assert all(
            alternative["score"] < row["score"] for alternative in row["alternatives"]
        )
    assert bpe_vocabulary.encode(make_sliced_string_array([None, ""]), 4).field(
        "ids"
    ).to_pylist() == [[], []]


def test_batch_encoding_matches_individual_encoding(vocabulary):
    texts = [prose(1), "a" * 50, "zz zz zz zz", *EDGE_CASE_TEXTS]
    expected = [
        vocabulary.encode(make_sliced_string_array([text]), 4)[0].as_py()
        for text in texts
    ]
    assert vocabulary.encode(make_sliced_string_array(texts), 4).to_pylist() == expected


def test_all_segmentations_round_trip_through_sentencepiece(
    spark, model_file, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        "a" * 20_000,
        " " * 1_000,
        "語" * 5_000,
    ]
    encoded_df = pieces.segment_documents(
        add_conflicting_columns(documents(spark, texts)), vocabulary
    )
    alternative_ids = F.transform(
        "alternatives",
        lambda alternative: pieces.apply_edits("ids", alternative["edits"]),
    )
    rows_by_id = collect_by_key(encoded_df.withColumn("others", alternative_ids))
    processor = SentencePieceProcessor(model_proto=model_file)
    # No piece spans two Chinese or Japanese characters, so those texts have only one segmentation.
    alternative_counts = {
        None: 0,
        "": 0,
        EDGE_CASE_TEXTS[2]: 1,
        EDGE_CASE_TEXTS[7]: 0,
        texts[-1]: 0,
    }
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert row.round_trip and len(row.others) == alternative_counts.get(text, 3)
        assert {processor.decode(ids) for ids in (row.ids, *row.others)} == {text or ""}


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_ids = vocabulary.encode(make_sliced_string_array(["word"]), 1)[0][
        "ids"
    ].as_py()
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, 2],),
        ([0, -7, 10**6, None],),
        ([utf8_lead_byte_id],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = ids_df.select(pieces.decode_pieces("ids", vocabulary))
    assert [row[0] for row in decoded_df.collect()] == [
        None,
        "",
        "word",
        "\ufffd" * 4,
        "\ufffd",
    ]


def test_fixture_segmentations_round_trip_and_are_sorted_by_score(spark, supplied):
    rows = piece_segmentations(spark, supplied).drop("ids").collect()
    assert len(rows) == 1_000 and all(row.round_trip for row in rows)
    for row in rows:
        assert (
            np.diff(
                [row.score, *(alternative.score for alternative in row.alternatives)]
            )
            <= 0
        ).all()
