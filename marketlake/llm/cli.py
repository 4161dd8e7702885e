"""CLI with one subcommand per operator. Reads Parquet; writes Parquet or the operator's format."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import IncompleteOutput, MarketLakeError
from marketlake.llm import (
    classifier,
    decontamination,
    divergence,
    fixity,
    packing,
    queries,
)
from marketlake.llm.minhash import SimilarityConfig
from marketlake.llm.near_duplicates import drop_near_duplicates
from marketlake.llm.reputation import Rule, classify_urls
from marketlake.llm.sharding import assign_shards
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.token_store import write_token_store
from marketlake.llm.warc import write_warc
from marketlake.session import build_session
from marketlake.sources import storage
from marketlake.sources.tables import write_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    args.spark = spark or build_session(f"marketlake.llm {args.command}")
    for name in args.tables:
        setattr(
            args,
            name,
            args.spark.read.parquet(storage.escape_glob(getattr(args, name))),
        )
    try:
        if (result := args.handler(args)) is not None:
            write_table(result, args.output)
    except MarketLakeError as error:
        print(f"marketlake.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _archive(args: Namespace) -> None:
    """Write pages as WARC files."""
    write_warc(args.pages, args.output, datetime.now(UTC))


def _seal(args: Namespace) -> None:
    """Store the Merkle trees of a WARC archive."""
    fixity.seal(args.spark, args.archive, args.output)


def _audit(args: Namespace) -> None:
    """Compare sealed replicas, and fail after writing the report if any is damaged."""
    replicas = {folder: fixity.Trees.load(args.spark, folder) for folder in args.trees}
    report = write_table(fixity.audit(replicas), args.output)
    if n_findings := report.filter("status != 'intact'").count():
        raise IncompleteOutput(
            f"{n_findings} records or files differ; see {args.output}"
        )


def _filter_urls(args: Namespace) -> DataFrame:
    """Allow or block each page by rules and by the reputation of its host."""
    rules = [
        Rule.parse(action, spec)
        for action in ("block", "allow")
        for spec in vars(args)[action]
    ]
    return classify_urls(args.pages, args.outcomes, rules)


def _classify(args: Namespace) -> DataFrame:
    """Keep the documents that a classifier, trained on the labels, scores highly enough."""
    model = classifier.train_classifier(args.docs, args.labels)
    return classifier.drop_low_quality(args.docs, model, args.min_score)


def _apply_rules(args: Namespace) -> DataFrame:
    """Keep the documents that resemble one of the languages of the corpus."""
    return divergence.drop_divergent(args.docs, divergence.fit_profiles(args.docs))


def _deduplicate(args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        args.docs, SimilarityConfig(args.shingle_words, args.min_percent)
    )


def _decontaminate(args: Namespace) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(args.docs, args.benchmark, args.window)


def _count(args: Namespace) -> DataFrame:
    """Add each document's number of tokens."""
    return count_tokens(args.docs, args.tokenizer)


def _shard(args: Namespace) -> DataFrame:
    """Add each document's shard and its slot there."""
    return assign_shards(args.docs, args.shards)


def _pack(args: Namespace) -> DataFrame:
    """Write the token ids of full training sequences."""
    chunks = packing.pack_documents(
        args.docs, args.capacity, args.end_id, args.tokenizer
    )
    return packing.assemble_sequences(chunks)


def _store(args: Namespace) -> None:
    """Write raw token ids with an index for access by key."""
    write_token_store(args.docs, args.output, args.end_id, args.tokenizer)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketlake.llm", description="Training data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *tables: str, **defaults: float
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, tables=tables)
        for option in (*tables, "output"):
            subparser.add_argument(f"--{option}", required=True)
        for option, value in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    add_command("archive", _archive, "pages")
    add_command("seal", _seal).add_argument("--archive", required=True)
    add_command("audit", _audit).add_argument(
        "trees", nargs="+", help="the most trusted first"
    )
    subparser = add_command("urls", _filter_urls, "pages", "outcomes")
    for action in ("allow", "block"):
        subparser.add_argument(
            f"--{action}", nargs="+", default=[], metavar="HOST/PATH"
        )

    add_command(
        "classify", _classify, "docs", "labels", min_score=queries.MIN_QUALITY_SCORE
    )
    add_command("rules", _apply_rules, "docs")
    dedup_defaults = {
        "shingle_words": SimilarityConfig.shingle_words,
        "min_percent": SimilarityConfig.min_percent,
    }
    add_command("deduplicate", _deduplicate, "docs", **dedup_defaults)
    window = decontamination.WINDOW_WORDS
    add_command("decontaminate", _decontaminate, "docs", "benchmark", window=window)
    add_command("shard", _shard, "docs", shards=queries.N_SHARDS)

    pack_parser = add_command("pack", _pack, "docs", capacity=queries.SEQUENCE_TOKENS)
    store_parser = add_command("store", _store, "docs")
    for subparser in (pack_parser, store_parser):
        subparser.add_argument(
            "--end-id", type=int, required=True, help="follows each document"
        )
    for subparser in (pack_parser, store_parser, add_command("count", _count, "docs")):
        subparser.add_argument(
            "--tokenizer", help="a JSON file (default: one in $TOKENIZER_DIR)"
        )
    return parser
