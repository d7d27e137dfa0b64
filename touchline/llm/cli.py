"""Apply one corpus operator to a Parquet table of documents, and write the result to a new directory."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import (
    credentials,
    decontamination,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from touchline.llm.arc_conversion import convert_arc
from touchline.llm.pii_examples import generate_training_examples
from touchline.llm.token_ledger import TokenLedger
from touchline.llm.vocabulary import Vocabulary
from touchline.session import build_session

ARGUMENTS = {
    "input": {},
    "output": {},
    "ledger": {"help": "the folder of the ledger"},
    "batch": {"help": "the id of this batch of changes"},
    "--labels": {"required": True, "help": "a table of doc_id and quality, 0 or 1"},
    "--examples": {
        "help": "a table of text and spans to learn from, besides the starter examples"
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--cut": {
        "action": "store_true",
        "help": "cut the passages out instead of dropping documents",
    },
    "--shards": {"type": int, "required": True},
    "--key": {"default": "doc_id", "help": "the column that decides the shard"},
    "--tokenizer": {
        "help": "a tokenizer file (default: the byte-level one in TOKENIZER_DIR)"
    },
    "--upserts": {"help": "a table of new and revised documents"},
    "--deletes": {"help": "a table of the doc_ids to withdraw"},
}


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read(path: str | None) -> DataFrame | None:
    return _spark().read.parquet(path) if path else None


def run_classify(args: Namespace) -> None:
    """Train a quality classifier on the labels and drop low-quality documents."""
    docs = _read(args.input)
    classifier = quality_classifier.train_classifier(docs, _read(args.labels))
    quality_classifier.drop_low_quality(docs, classifier).write.parquet(args.output)


def run_drop_outliers(args: Namespace) -> None:
    """Drop documents that are statistical outliers for their language and source."""
    quality_rules.drop_outliers(_read(args.input)).write.parquet(args.output)


def run_dedup(args: Namespace) -> None:
    """Keep one document from each group of near duplicates."""
    simhash.drop_near_duplicates(_read(args.input)).write.parquet(args.output)


def run_decontaminate(args: Namespace) -> None:
    """Remove benchmark text."""
    decontaminate = (
        decontamination.cut_benchmark_passages
        if args.cut
        else decontamination.drop_contaminated
    )
    decontaminate(_read(args.input), _read(args.benchmark)).write.parquet(args.output)


def run_redact_secrets(args: Namespace) -> None:
    """Replace credentials with a placeholder."""
    credentials.redact_secrets(_read(args.input)).write.parquet(args.output)


def run_redact_pii(args: Namespace) -> None:
    """Replace PII with its entity type."""
    examples = generate_training_examples(_spark())
    if args.examples:
        examples = examples.unionByName(_read(args.examples).select(examples.columns))
    pii.redact_pii(_read(args.input), pii.train_tagger(examples)).write.parquet(
        args.output
    )


def run_pack(args: Namespace) -> None:
    """Split tokenised documents into sequences whose lengths are powers of two."""
    packing.pack_documents(
        _read(args.input), Vocabulary.load(args.tokenizer)
    ).write.parquet(args.output)


def run_shard(args: Namespace) -> None:
    """Write the rows to one directory per shard."""
    sharding.write_shards(_read(args.input), args.output, args.shards, args.key)


def run_count_tokens(args: Namespace) -> None:
    """Commit a batch of changes to a token ledger, and print its totals by tokenizer."""
    ledger = TokenLedger(_spark(), args.ledger)
    ledger.commit(
        args.batch,
        _read(args.upserts),
        _read(args.deletes),
        [Vocabulary.load(args.tokenizer)],
    )
    ledger.totals().groupBy("tokenizer").sum().show(truncate=False)


def run_convert_arc(args: Namespace) -> None:
    """Convert a directory of ARC files to WARC."""
    print(
        f"{convert_arc(_spark(), args.input, args.output).count()} damaged stretches were not converted"
    )


_PATH_ARGS = ("input", "output")

COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {
    run_classify: (*_PATH_ARGS, "--labels"),
    run_drop_outliers: _PATH_ARGS,
    run_dedup: _PATH_ARGS,
    run_decontaminate: (*_PATH_ARGS, "--benchmark", "--cut"),
    run_redact_secrets: _PATH_ARGS,
    run_redact_pii: (*_PATH_ARGS, "--examples"),
    run_pack: (*_PATH_ARGS, "--tokenizer"),
    run_shard: (*_PATH_ARGS, "--shards", "--key"),
    run_count_tokens: ("ledger", "batch", "--upserts", "--deletes", "--tokenizer"),
    run_convert_arc: _PATH_ARGS,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.run(args)
