"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from vacancymill.functions.base import ColumnOrName
from vacancymill.llm.batches import (
    TokenizedTexts,
    build_character_table,
    code_points,
    map_texts,
    lengths_to_segment_ids,
    sum_segments,
    mix64,
    sorted_distinct,
    struct_array,
)

SYMBOLS = "#*$%&|<>"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as was are this by from "
    "der die das und den von zu mit sich nicht ist ein eine als auf für "
    "le la les de des du et un une en que qui dans pour pas est sur avec "
    "el los las y del se por con no una su para es al"
).split()

# Terminal punctuation in Latin, Chinese, Arabic and Indic scripts.
SENTENCE_ENDS = ".!?\"'”’»)。！？؟।"

_CHARACTER_CLASSES = {
    "n_symbols": lambda character: character in SYMBOLS,
    "n_letters": lambda character: unicodedata.category(character)[0] in "LM",
    "n_ascii_letters": lambda character: character.isascii() and character.isalpha(),
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
}

SIGNALS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lettered_words",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_closed_lines",
)


def quality_signals(text: ColumnOrName) -> Column:
    """Return a struct of the counts in ``SIGNALS``. All are 0 for a null or blank text.

    ``word_chars`` counts the code points in words. Lines are split on ``\\n``, ignoring blank ones.
    ``n_dup_lines`` counts duplicates of earlier lines, and ``n_closed_lines`` counts lines ending
    in terminal punctuation. ``n_repeat_words`` counts words in trigrams that repeat in the text.
    """
    return map_texts(
        text, _count_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    signals = _compute_word_signals(words) | _compute_line_signals(texts)
    signals["n_repeat_words"] = _count_repeated_words(words)
    return struct_array(**{name: signals[name] for name in SIGNALS})


def _compute_word_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    char_codes, offsets = code_points(words.vocabulary)
    checks = list(enumerate(_CHARACTER_CLASSES.values()))
    class_masks = build_character_table(
        char_codes, lambda c: sum(check(c) << bit for bit, check in checks)
    )[char_codes]
    word_signals = {
        name: sum_segments(class_masks >> bit & 1, offsets)
        for bit, name in enumerate(_CHARACTER_CLASSES)
    }
    word_signals["word_chars"] = np.diff(offsets)
    word_signals["n_lettered_words"] = word_signals["n_letters"] > 0
    is_stop_word = pc.is_in(pc.utf8_lower(words.vocabulary), pa.array(STOP_WORDS))
    word_signals["n_stop_words"] = is_stop_word.to_numpy(zero_copy_only=False)
    return {"n_words": words.counts} | {
        name: words.total(v) for name, v in word_signals.items()
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    row_ids = lengths_to_segment_ids(words.counts)
    word_ids = words.ids.astype(np.uint64)
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    prefix_keys = row_ids[starts].astype(np.uint64) << np.uint64(32) | word_ids[starts]
    trigram_hashes = mix64(prefix_keys) ^ (
        word_ids[starts + 1] << np.uint64(32) | word_ids[starts + 2]
    )
    sorted_hashes = np.sort(trigram_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(trigram_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return sum_segments(is_repeated, words.offsets)


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    trimmed = pc.ascii_rtrim_whitespace(lines)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(trimmed, -1), pa.array(list(SENTENCE_ENDS))
    )
    row_ids = lengths_to_segment_ids(line_lists.value_lengths().to_numpy())
    line_keys = row_ids << 32 | lines.dictionary_encode().indices.to_numpy()

    def count_per_text(selected_row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(selected_row_ids, minlength=len(texts))

    n_lines = count_per_text(row_ids[has_word])
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - count_per_text(sorted_distinct(line_keys[has_word]) >> 32),
        "n_closed_lines": count_per_text(
            row_ids[ends_sentence.to_numpy(zero_copy_only=False)]
        ),
    }
