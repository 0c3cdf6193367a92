"""Tests for the corpus CLI commands. The email address and chat record are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import prose
from vacancymill.llm import cli

ROWS = [
    {
        "doc_id": index,
        "page_id": index,
        "conv_id": index,
        "url": "http://a.example",
        "source": "ab"[index],
        "toxic": index,
        "text": f"{prose(1)} a@example.com",
        "html": "<p>Some text",
        "record": '{"prompt": "Hi", "completion": "Hello"}',
    }
    for index in range(2)
]


@pytest.mark.parametrize(
    ("command", "condition", "count"),
    [
        ("extract", "text = 'Some text'", 2),
        ("filter", "true", 2),
        ("dedup", "true", 1),
        ("edit-classes", "class_id = 0", 2),
        ("redact", "endswith(text, '[EMAIL]')", 2),
        ("toxicity --labelled {input}", "score BETWEEN 0.49 AND 0.51", 2),
        ("format-chats", "text = '<s>[INST]Hi[/INST][ANS]Hello</s>'", 2),
        ("mix --weights a=1", "source = 'a'", 2),
        ("encode --n-best 2", "round_trip AND size(alternatives) = 1", 2),
        ("encode --follow-merges", "round_trip AND score = 0", 2),
        ("shards --sequence-length 8", "n_sequences > 50", 1),
    ],
)
def test_command_writes_expected_output(spark, tmp_path, command, condition, count):
    input_path = str(tmp_path / "input.parquet")
    output_path = str(tmp_path / "output")
    pq.write_table(pa.Table.from_pylist(ROWS), input_path)
    subcommand, *options = (arg.format(input=input_path) for arg in command.split())
    cli.main([subcommand, input_path, output_path, *options])
    output_df = spark.read.parquet(
        f"{output_path}/index" if subcommand == "shards" else output_path
    )
    assert output_df.where(condition).count() == count
