"""CLI for corpus preparation. Each command reads one input and writes a new output directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vacancymill.llm import (
    chat_layouts,
    chat_template,
    edit_embedding,
    minhash,
    mixing,
    pieces,
    pii,
    quality,
    style_tree,
    token_shards,
    toxicity,
)
from vacancymill.operators.frames import create_literal_df
from vacancymill.session import build_session


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract the main text of pages (page_id, url, html)."""
    return style_tree.extract_main_text(pages)


def _filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter documents by predicted quality."""
    return quality.filter_by_quality(docs, min_probability=args.min_probability)


def _dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop near-duplicate documents, keeping one per cluster."""
    return minhash.drop_near_duplicates(docs)


def _edit_classes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cluster documents whose edit distance is at most a tenth of their length."""
    return edit_embedding.cluster_by_edit_distance(docs, args.max_edits)


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]."""
    return pii.redact_pii(docs)


def _toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents for toxicity with a model trained on labelled data (text, toxic)."""
    model = toxicity.fit_toxicity_model(docs.sparkSession.read.parquet(args.labelled))
    return docs.select("doc_id", toxicity.toxicity_score("text", model).alias("score"))


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    parsed_weights = (spec.rpartition("=") for spec in args.weights)
    rows = [
        {"source": source, "weight": float(weight)}
        for source, _, weight in parsed_weights
    ]
    weights_df = create_literal_df(
        docs.sparkSession, rows, "source string, weight double"
    )
    mix = mixing.plan_mix(
        docs, mixing.explicit_weights(weights_df), [args.budget], args.max_epochs
    )
    return mix.take(docs, args.budget)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Compute the n-best SentencePiece segmentations of each document."""
    vocabulary = pieces.load_vocabulary(
        docs.sparkSession, args.tokenizer, args.follow_merges
    )
    return pieces.segment_documents(docs, vocabulary, args.n_best)


def _format_chats(records: DataFrame, args: Namespace) -> DataFrame:
    """Render chat records (conv_id, record as JSON) as training text with a loss mask."""
    return chat_template.format_conversations(chat_layouts.canonical_turns(records))


def _shards(docs: DataFrame, args: Namespace) -> None:
    """Write documents as shuffled binary shards of token ids."""
    vocabulary = token_shards.BpeVocabulary.load(docs.sparkSession, args.tokenizer)
    token_shards.write_token_shards(
        docs, args.output, vocabulary, args.key, args.sequence_length
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vacancymill.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "input", help="Parquet files; documents have doc_id and text"
        )
        command.add_argument("output", help="a new folder")
        command.set_defaults(run=handler)
        return command

    add_command("extract", _extract)
    add_command("filter", _filter).add_argument(
        "--min-probability", type=float, default=0.5
    )
    add_command("dedup", _dedup)
    add_command("edit-classes", _edit_classes).add_argument("--max-edits", type=int)
    add_command("redact", _redact)
    add_command("toxicity", _toxicity).add_argument(
        "--labelled", required=True, help="Parquet files"
    )
    add_command("format-chats", _format_chats)

    command = add_command("mix", _mix)
    command.add_argument("--weights", nargs="+", required=True, metavar="SOURCE=WEIGHT")
    command.add_argument(
        "--budget", type=float, default=1.0, help="as a multiple of all words"
    )
    command.add_argument("--max-epochs", type=float, default=2.0)

    command = add_command("encode", _encode)
    command.add_argument(
        "--tokenizer", help="a SentencePiece model; default: in $TOKENIZER_DIR"
    )
    command.add_argument("--n-best", type=int, default=4)
    command.add_argument(
        "--follow-merges", action="store_true", help="a BPE model's own ids first"
    )

    command = add_command("shards", _shards)
    command.add_argument(
        "--tokenizer", help="a file of BPE ranks; default: in $TOKENIZER_DIR"
    )
    command.add_argument(
        "--key", default="epoch-0", help="another key gives another order"
    )
    command.add_argument("--sequence-length", type=int, default=2048)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
