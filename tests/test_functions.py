"""Tests for column expressions, using edge cases and brute-force reference searches."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from random import Random

from pyspark.sql import functions as F

from tests.builders import evaluate_expression
from vacancymill.functions.base import timestamp_literal
from vacancymill.functions.keywords import tag_skills
from vacancymill.functions.measures import percent
from vacancymill.functions.replies import normalize_role_reply, parse_skill_reply
from vacancymill.functions.skills import clean_skills, distinct_skills
from vacancymill.functions.text import fingerprint, fold_case, mentions, posting_text
from vacancymill.rules import DEFAULT_ALIASES, DEFAULT_ROLES, DEFAULT_TERMS, Rules, Term
from vacancymill.sources.rule_lists import load_rules


def assert_expression_results(spark, expression, cases: dict) -> None:
    results = evaluate_expression(
        spark, expression, "text string", [(text,) for text in cases]
    )
    assert dict(zip(cases, results, strict=True)) == cases


def find_occurrence_boundaries(text: str, substring: str) -> list[tuple[str, str]]:
    """Return the characters before and after each match, using a space at either end of text."""
    padded = f" {text} "
    starts = (start for start in range(len(text)) if text.startswith(substring, start))
    return [(padded[start], padded[start + len(substring) + 1]) for start in starts]


def generate_random_texts(seed: int, count: int, max_length: int) -> list[str]:
    rng = Random(seed)
    alphabet = "aAbB1é_  .+\\E🚀熟"
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def test_tag_skills_returns_terms_in_vocabulary_order(spark):
    cases = {
        "sql server and python": ["Python", "SQL", "SQL Server"],
        "JavaScript and PostgreSQL": ["JavaScript", "PostgreSQL"],
        "C++ and C# developer": [],
        "C++17": ["C++"],
        "ready to go and excel": ["Excel"],
        "Go, Postgres, k8s": ["Go"],
        "Google Cloud Platform": ["Google Cloud"],
        "Power\xa0BI, Power  BI, 熟悉Python, İSQL": [],
        "x " * 20_000 + "CI/CD": ["CI/CD"],
        "": [],
        None: [],
    }
    assert_expression_results(spark, tag_skills(F.col("text"), DEFAULT_TERMS), cases)


def test_tag_skills_returns_empty_array_for_empty_vocabulary(spark):
    assert_expression_results(spark, tag_skills(F.col("text"), []), {"Python": []})


def test_tag_skills_matches_brute_force_search(spark):
    term_texts = sorted(set(generate_random_texts(1, 150, 3)))
    terms = [Term(text, index % 3 == 0) for index, text in enumerate(term_texts)]

    def is_word_char(character: str) -> bool:
        return character.isalnum() or character == "_"

    def term_matches(term: Term, text: str) -> bool:
        keyword, text = (
            (term.text, text)
            if term.case_sensitive
            else (term.text.lower(), text.lower())
        )
        return any(
            is_word_char(before) != is_word_char(keyword[0])
            and is_word_char(after) != is_word_char(keyword[-1])
            for before, after in find_occurrence_boundaries(text, keyword)
        )

    cases = {
        text: [term.text for term in terms if term_matches(term, text)]
        for text in generate_random_texts(2, 1_500, 14)
    }
    assert_expression_results(spark, tag_skills(F.col("text"), terms), cases)


def test_mentions_matches_brute_force_search(spark):
    pairs = list(
        zip(
            generate_random_texts(3, 6_000, 14),
            generate_random_texts(4, 6_000, 2),
            strict=True,
        )
    )
    expected = [
        any(
            not any(char.isascii() and char.isalnum() for char in boundary_chars)
            for boundary_chars in find_occurrence_boundaries(text.lower(), name.lower())
        )
        for text, name in pairs
    ]
    actual = evaluate_expression(
        spark,
        mentions(fold_case("text"), fold_case("name")),
        "text string, name string",
        pairs,
    )
    assert actual == expected and sum(actual) > 300


def test_clean_skills_filters_normalizes_and_deduplicates_idempotently(spark):
    cases = [
        (["Postgres", "PostgreSQL"], "we use postgres", ["PostgreSQL"]),
        (["AWS"], "Amazon Web Services", ["AWS"]),
        (["SAS Viya", "SAS Studio"], "SAS required", ["SAS"]),
        (["Java", "dbt"], "JavaScript only", []),
        (["C++", ".NET"], "C++ and .NET", ["C++", ".NET"]),
        (["C++", ".NET"], "C++17 and ASP.NET", []),
        (["Go"], "ready to go", ["Go"]),
        (["\xa0python\t", "Python", "", None], "Python", ["python"]),
        ([".*", "(", "\\E.*", "a\\"], "anything a\\", ["a\\"]),
        (["ΟΔΟΣ"], "ΟΔΟΣ.Α", ["ΟΔΟΣ"]),
        (["Python"], None, []),
        (None, "Python", []),
    ]
    cleaned_once = clean_skills("skills", F.col("text"), DEFAULT_ALIASES)
    cleaned_twice = clean_skills(cleaned_once, F.col("text"), DEFAULT_ALIASES)
    for cleaned in (cleaned_once, cleaned_twice):
        actual = evaluate_expression(
            spark,
            cleaned,
            "skills array<string>, text string",
            [case[:2] for case in cases],
        )
        assert actual == [case[2] for case in cases]


def test_distinct_skills_preserves_first_occurrence_order(spark):
    rows = [(["b", None, "a", "b", "B", ""],), ([],), (None,)]
    assert evaluate_expression(
        spark, distinct_skills(), "skills array<string>", rows
    ) == [
        ["b", "a", "B", ""],
        [],
        [],
    ]


def test_parse_skill_reply_distinguishes_failure_from_empty_array(spark):
    # Synthetic model replies.
    invalid_replies = [
        "none",
        "['SQL']",
        '["SQL",]',
        '[["SQL"]]',
        '["a[0]"]',
        "[NaN]",
        '["a\nb"]',
        "",
        None,
    ]
    cases = {
        'Sure: ["SQL", 7, null, true, {"a": "b"}] and ["Go"]': ["SQL"],
        '] {"skills": [\n" S\\u00e9 ", "", "", "7"\n]}': [" Sé ", "", "", "7"],
        "[]": [],
        '[see below] ["SQL"]': None,
        **dict.fromkeys(invalid_replies),
    }
    assert_expression_results(spark, parse_skill_reply("text"), cases)


def test_normalize_role_reply_returns_known_label_or_other(spark):
    # Synthetic model replies.
    cases = {
        **dict.fromkeys(['"DevOps"', "\xa0```devops'\n"], "devops"),
        **dict.fromkeys(["devops.", "data engineering", '" devops "', ""], "other"),
        None: None,
    }
    assert_expression_results(spark, normalize_role_reply("text", DEFAULT_ROLES), cases)


def test_posting_text_treats_nulls_as_empty(spark):
    rows = [("a", "b"), (None, "b"), ("a", None), (None, None)]
    assert evaluate_expression(
        spark, posting_text(), "title string, description string", rows
    ) == [
        "a b",
        " b",
        "a ",
        " ",
    ]


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
        ("ab", ""),
    ]
    assert (
        len(
            set(
                evaluate_expression(
                    spark, F.hex(fingerprint("a", "b")), "a string, b string", rows
                )
            )
        )
        == 5
    )


def test_percent_divides_before_scaling_and_handles_zero_total(spark):
    assert evaluate_expression(
        spark, percent("a", "b"), "a bigint, b bigint", [(1, 3), (2, 0)]
    ) == [
        (1 / 3) * 100,
        0.0,
    ]


def test_timestamp_literals_are_in_utc(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30)
    offset_timestamp = datetime(2026, 3, 8, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    row = (
        spark.range(1)
        .select(*map(timestamp_literal, (dst_gap_timestamp, offset_timestamp)))
        .first()
    )
    assert set(row) == {dst_gap_timestamp}


def test_default_rules_match_supplied_rule_lists(spark, supplied, tmp_path):
    loaded_rules = load_rules(spark, supplied)
    assert (loaded_rules.terms, loaded_rules.aliases) == (
        DEFAULT_TERMS,
        DEFAULT_ALIASES,
    )
    assert set(loaded_rules.roles) == set(DEFAULT_ROLES)
    assert load_rules(spark, str(tmp_path)) == Rules()
