"""Apply one corpus operator to a Parquet table and write its result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from venuerec.llm import (
    decontamination,
    language_id,
    line_dedup,
    simhash,
    substring_dedup,
    toxicity,
)
from venuerec.llm.block_max_search import quantize, top_k
from venuerec.llm.mixing import mix_sources
from venuerec.llm.sharding import write_shards
from venuerec.llm.url_filter import apply_url_rules
from venuerec.runtime.session import get_session

Command = Callable[[DataFrame, argparse.Namespace], None]


def languages(docs: DataFrame, given: argparse.Namespace) -> None:
    """Add each text's language, learned from the documents that have a `lang`."""
    labelled = _read_parquet(given.labelled) if given.labelled else docs
    dictionaries = language_id.train_dictionaries(labelled)
    language_id.identify_language(docs, dictionaries, given.min_margin).write.parquet(
        given.output
    )


def urls(pages: DataFrame, given: argparse.Namespace) -> None:
    """Add the verdict of a list of hosts and paths on each `url`."""
    apply_url_rules(pages, _read_parquet(given.rules), given.unlisted).write.parquet(
        given.output
    )


def score_toxicity(docs: DataFrame, given: argparse.Namespace) -> None:
    """Add how likely each text is to be toxic."""
    labels = _read_parquet(given.labels) if given.labels else None
    model = toxicity.train_toxicity(docs, labels, sample_rows=given.sample_rows)
    toxicity.score_toxicity(docs, model).write.parquet(given.output)


def dedup_documents(docs: DataFrame, given: argparse.Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    simhash.drop_near_duplicates(
        docs, given.shingle_words, given.max_distance
    ).write.parquet(given.output)


def dedup_passages(docs: DataFrame, given: argparse.Namespace) -> None:
    """Cut the long passages that an earlier document holds."""
    substring_dedup.remove_repeated_passages(docs, given.window).write.parquet(
        given.output
    )


def dedup_lines(docs: DataFrame, given: argparse.Namespace) -> None:
    """Delete later copies of runs of lines."""
    line_dedup.remove_repeated_lines(
        docs, given.min_lines, given.min_bytes
    ).write.parquet(given.output)


def decontaminate(docs: DataFrame, given: argparse.Namespace) -> None:
    """Drop the documents that hold benchmark text."""
    clean = decontamination.drop_contaminated(
        docs, _read_parquet(given.benchmark), given.window, given.slop
    )
    clean.write.parquet(given.output)


def search(embeddings: DataFrame, given: argparse.Namespace) -> None:
    """Find each query's highest inner products among the embeddings."""
    top_k(
        quantize(_read_parquet(given.queries)), quantize(embeddings), given.k
    ).write.parquet(given.output)


def mix(docs: DataFrame, given: argparse.Namespace) -> None:
    """Take documents so that the sources' words follow the weights."""
    weights = docs.sparkSession.createDataFrame(
        given.weights, "source string, weight double"
    )
    mix_sources(
        docs, weights, given.budget, given.max_epochs, given.seed
    ).documents().write.parquet(given.output)


def shard(docs: DataFrame, given: argparse.Namespace) -> None:
    """Shuffle the documents into shards of equal length."""
    write_shards(docs, given.output, given.shards, given.seed)


def weight(text: str) -> tuple[str, float]:
    source, number = text.rsplit("=", 1)
    return source, float(number)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m venuerec.llm", description=__doc__)
    commands = parser.add_subparsers(metavar="command", required=True)

    def command(run: Command) -> Callable[..., argparse.Action]:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument("input", help="a Parquet table")
        options.add_argument("output", help="a folder that does not exist yet")
        return options.add_argument

    option = command(languages)
    option("--labelled", help="(text, lang) to learn from instead of the input")
    option(
        "--min-margin",
        type=float,
        default=language_id.MIN_MARGIN,
        help="reject texts with a smaller score",
    )

    option = command(urls)
    option("--rules", required=True, help="a table of (host, path, verdict)")
    option(
        "--unlisted",
        choices=("allow", "block"),
        default="allow",
        help="the verdict where no rule fits",
    )

    option = command(score_toxicity)
    option("--labels", help="hand labels (doc_id, toxic)")
    option(
        "--sample-rows",
        type=int,
        default=toxicity.SAMPLE_ROWS,
        help="texts that the classifier is fitted on",
    )

    option = command(dedup_documents)
    option("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    option(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="bits in which near duplicates may differ",
    )

    option = command(dedup_passages)
    option(
        "--window",
        type=int,
        default=substring_dedup.WINDOW_WORDS,
        help="words in the shortest passage",
    )

    option = command(dedup_lines)
    option(
        "--min-lines",
        type=int,
        default=line_dedup.MIN_LINES,
        help="lines in the shortest run",
    )
    option(
        "--min-bytes",
        type=int,
        default=line_dedup.MIN_BYTES,
        help="bytes in the shortest run",
    )

    option = command(decontaminate)
    option("--benchmark", required=True, help="a table of (item_id, text)")
    option(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="benchmark words that make a match",
    )
    option(
        "--slop",
        type=int,
        default=0,
        help="other words that may be strewn into a match",
    )

    option = command(search)
    option(
        "--queries",
        required=True,
        help="a table of (vec_id, embedding), like the input",
    )
    option("-k", type=int, default=10, help="results per query")

    option = command(mix)
    option(
        "--weights",
        type=weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
        help="others give nothing",
    )
    option(
        "--budget", type=int, help="words to take; by default as many as the input has"
    )
    option(
        "--max-epochs", type=int, default=3, help="how often a document may be taken"
    )
    option("--seed", type=int, default=0)

    option = command(shard)
    option("--shards", type=int, required=True)
    option("--seed", type=int, default=0)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    given.run(_read_parquet(given.input), given)


def _read_parquet(path: str) -> DataFrame:
    return get_session().read.parquet(path)
