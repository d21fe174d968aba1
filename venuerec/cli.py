"""The command line: one subcommand for each job that starts from files, topics or stored tables."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuerec import defaults
from venuerec.jobs import csv_loads, dumps, feeds, index, merge
from venuerec.jobs.nearby import publish_top_rated
from venuerec.jobs.ratings import latest_ratings
from venuerec.jobs.search import Search
from venuerec.model import from_files
from venuerec.model.factors import FactorModel, train_and_save
from venuerec.model.from_dumps import BatchSearchPipeline
from venuerec.model.recommend import recommend_near_requests
from venuerec.model.requests import answer_requests
from venuerec.model.settings import Settings
from venuerec.plans import discover_queries
from venuerec.runtime.session import get_session
from venuerec.sources import csv_files
from venuerec.sources.connectors import Connector
from venuerec.sources.csv_files import Layout, read_csv_records, read_records
from venuerec.sources.tables import (
    Table,
    resolve_current_paths,
    read_table,
    overwrite_table,
)
from venuerec.sources.text_files import read_lines
from venuerec.sources.topics import Broker, FolderBroker, KafkaBroker
from venuerec.streaming import ingest as consumer
from venuerec.streaming.chain import LINES_PER_BATCH, StreamingPipeline, IngestPipeline
from venuerec.streaming.publish import publish_files
from venuerec.streaming.runner import Schedule

Command = Callable[[SparkSession, Namespace], None]

CSV_LOADERS = {
    "business": csv_loads.load_business_csv,
    "review": csv_loads.load_review_csv,
}
LAYOUTS = {
    "business": csv_files.BUSINESS_LAYOUT,
    "review": csv_files.REVIEW_LAYOUT,
    "tip": csv_files.TIP_LAYOUT,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("venuerec").setLevel(logging.INFO)
    args.command(get_session(dict(args.conf)), args)


def flatten_json(spark: SparkSession, args: Namespace) -> None:
    """Flatten JSON-lines dumps into one CSV folder each."""
    files = dumps.convert_json_files(
        spark, dict(args.dumps), args.output, args.quarantine
    )
    print(*map(files.path, files.columns), sep="\n")


def merge_csv(spark: SparkSession, args: Namespace) -> None:
    """Merge the business and tip CSV files into the quoted eleven-field CSV."""
    layouts = args.business_layout, args.tip_layout
    merge.merge_csv_files(
        spark, args.businesses, args.tips, args.output, args.single_file, *layouts
    )
    print(*resolve_current_paths(spark, args.output))


def csv_to_json(spark: SparkSession, args: Namespace) -> None:
    """Turn the merged CSV into JSON lines."""
    merge.convert_merged_file(spark, args.csv, args.output, args.quarantine)
    print(*resolve_current_paths(spark, args.output))


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load business or review CSV files into a typed table."""
    layout = getattr(args, f"{args.kind}_layout")
    CSV_LOADERS[args.kind](
        read_csv_records(spark, args.csv, layout), args.output, args.quarantine, layout
    )


def load_json(spark: SparkSession, args: Namespace) -> None:
    """Load the nested business dump into a typed table."""
    dumps.load_business_dump(
        read_lines(spark, {"business": args.dump}), args.output, args.quarantine
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send the lines of files that were not sent yet to message topics, in order and at a limited rate."""
    files = dict(args.files)
    broker = _build_broker(spark, args)
    publish_files(
        spark, files, broker, args.lines_per_batch, _build_schedule(args)
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic into the raw index."""
    messages = _build_broker(spark, args).subscribe(args.topic)
    raw = consumer.RawIndex(spark, args.index)
    follow = consumer.ingest_distinct if args.distinct else consumer.ingest
    follow(messages, raw, _build_schedule(args)).awaitTermination()


def follow_nearby(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic into the raw index, and refresh the nearby list after every batch."""
    messages = _build_broker(spark, args).subscribe(args.topic)
    raw = consumer.RawIndex(spark, args.index)
    stream = consumer.ingest_and_refresh_nearby(
        messages,
        raw,
        args.output,
        _build_schedule(args),
        _build_nearby_query(args),
        args.top,
    )
    stream.awaitTermination()


def import_documents(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw index with the documents in any Spark data source, such as a search index."""
    consumer.RawIndex(spark, args.index).documents.replace(
        _build_connector(args).read_documents(spark)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Replace the content of any Spark data source, such as the index behind a dashboard, with a stored table."""
    write = (
        _build_connector(args).append if args.append else _build_connector(args).replace
    )
    write(read_table(spark, args.table))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw index without copies; stop the ingest first."""
    consumer.RawIndex(spark, args.index).compact()


def nearby(spark: SparkSession, args: Namespace) -> None:
    """Store and print the best-starred businesses around a position, from the raw index."""
    documents = consumer.RawIndex(spark, args.index).documents.read()
    _print_top_k(
        index.recommend_nearby(
            documents, args.output, _build_nearby_query(args), args.top
        ).rows,
        "line",
    )


def chain(spark: SparkSession, args: Namespace) -> None:
    """Take business and tip dumps through every stage up to the nearby list; changed dumps add to the index."""
    stages = StreamingPipeline(spark, args.output, _build_nearby_query(args), args.top)
    lines = stages.read_dumps(args.businesses, args.tips)
    if args.dashboard:
        shown = stages.refresh_dashboard(
            lines, Connector("json", {"path": args.dashboard})
        )
        _print_top_k(shown, "business_id", "stars")
    else:
        _print_top_k(stages.run(lines), "name", "stars")


def replay_csv(spark: SparkSession, args: Namespace) -> None:
    """Send the new records of a growing merged CSV file through a topic into the raw index, in file order."""
    IngestPipeline(spark, args.output, args.lines_per_batch).run_on_merged(
        read_records(spark, args.csv)
    )


def city_feeds(spark: SparkSession, args: Namespace) -> None:
    """Cut the restaurants of the raw index into one JSON-lines feed per town."""
    print(
        feeds.write_city_feeds(
            consumer.RawIndex(spark, args.index).documents.read(), args.output
        ).root
    )


def search(spark: SparkSession, args: Namespace) -> None:
    """Answer one search from the business and review CSV files."""
    wanted = Search(args.food, args.city, args.state)
    layouts = (args.business_layout, args.review_layout)
    answer = from_files.answer_from_csv_files(
        spark,
        args.businesses,
        args.reviews,
        wanted,
        args.user,
        args.export,
        _build_settings(args),
        args.top,
        layouts,
    )
    _print_top_k(answer.rows, "name", "shown")


def search_dumps(spark: SparkSession, args: Namespace) -> None:
    """Answer one search from the JSON dumps, for the users named or for every reviewer."""
    stages = BatchSearchPipeline(
        spark,
        args.output,
        Search(args.food, args.city, args.state),
        _build_settings(args),
        args.top,
    )
    stages.run_on_files(args.businesses, args.reviews, args.users)
    print(*resolve_current_paths(spark, f"{args.output}/answers"))


def score_files(spark: SparkSession, args: Namespace) -> None:
    """Train on a '::' rating file and store each user's best lines of a candidate file."""
    lines = from_files.read_rating_files(spark, args.ratings, args.candidates)
    overwrite_table(
        from_files.recommend_from_lines(lines, _build_settings(args), args.top).rows,
        args.output,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the model on a review table and save it."""
    train_and_save(
        latest_ratings(read_table(spark, args.reviews)),
        Table(spark, args.output),
        _build_settings(args),
    )


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a whole table of search requests and store the answers."""
    requests, businesses, reviews = (
        read_table(spark, path)
        for path in (args.requests, args.businesses, args.reviews)
    )
    overwrite_table(
        answer_requests(
            requests,
            businesses,
            latest_ratings(reviews),
            _build_settings(args),
            args.top,
        ),
        args.output,
    )


def nearby_lists(spark: SparkSession, args: Namespace) -> None:
    """Answer a whole table of nearby requests, by stars or with a saved model, and store the lists."""
    requests = read_table(spark, args.requests)
    businesses = read_table(spark, args.businesses)
    if args.model:
        model = FactorModel.load(spark, args.model)
        overwrite_table(
            recommend_near_requests(
                model, requests, businesses, args.radius_km, args.top
            ),
            args.output,
        )
    else:
        publish_top_rated(requests, businesses, args.output, args.radius_km, args.top)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables, and show or store its result."""
    rows = discover_queries()[args.name](spark, args.data)
    if args.output:
        overwrite_table(rows, args.output)
    else:
        rows.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="venuerec", description="Restaurant search and recommendation on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, paths: str, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        summary = inspect.getdoc(command)
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        options.set_defaults(command=command)
        for name in paths.split():
            options.add_argument(f"--{name}", required=True, metavar="PATH")
        for add_group in option_groups:
            add_group(options)
        return options

    add(flatten_json, "output quarantine").add_argument(
        "dumps", type=_pair, nargs="+", metavar="NAME=PATH"
    )
    options = add(
        merge_csv, "businesses tips output", partial(_layout_options, "business", "tip")
    )
    options.add_argument("--single-file", action="store_true")
    add(csv_to_json, "csv output quarantine")
    search_layouts = partial(_layout_options, "business", "review")
    add(load_csv, "csv output quarantine", search_layouts).add_argument(
        "kind", choices=CSV_LOADERS
    )
    add(load_json, "dump output quarantine")

    options = add(publish, "progress", _stream_options)
    options.add_argument("files", type=_pair, nargs="+", metavar="TOPIC=PATH")
    options.add_argument(
        "--lines-per-batch",
        type=int,
        required=True,
        help="the most lines sent in one interval",
    )
    options = add(ingest, "index progress", _stream_options)
    options.add_argument("topic")
    options.add_argument(
        "--distinct", action="store_true", help="drop documents that were sent before"
    )
    add(
        follow_nearby,
        "index output progress",
        _stream_options,
        _vicinity_options,
        _list_options,
    ).add_argument("topic")
    add(import_documents, "index", _connector_options)
    add(export, "table", _connector_options).add_argument(
        "--append", action="store_true", help="keep what is there"
    )
    add(compact, "index")
    add(nearby, "index output", _vicinity_options, _list_options)
    options = add(chain, "businesses tips output", _vicinity_options, _list_options)
    options.add_argument(
        "--dashboard",
        metavar="PATH",
        help="a folder whose JSON documents the list replaces",
    )
    add(replay_csv, "csv output").add_argument(
        "--lines-per-batch", type=int, default=LINES_PER_BATCH
    )
    add(city_feeds, "index output")

    options = add(
        search,
        "businesses reviews export",
        _search_options,
        search_layouts,
        _model_options,
        _list_options,
    )
    options.add_argument("--user", default="")
    options = add(
        search_dumps,
        "businesses reviews output",
        _search_options,
        _model_options,
        _list_options,
    )
    options.add_argument("--users", nargs="+", default=[], metavar="ID")
    add(score_files, "ratings candidates output", _model_options, _list_options)
    add(train, "reviews output", _model_options)
    add(answer, "requests businesses reviews output", _model_options, _list_options)
    options = add(nearby_lists, "requests businesses output", _list_options)
    options.add_argument("--radius-km", type=float, default=defaults.RADIUS_KM)
    options.add_argument("--model", metavar="PATH", help="the output of `train`")
    add(query, "data", _query_options)
    return parser


def _stream_options(options: ArgumentParser) -> None:
    broker = options.add_mutually_exclusive_group(required=True)
    broker.add_argument(
        "--topics", metavar="PATH", help="a folder that holds the topics"
    )
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    options.add_argument(
        "--interval",
        type=float,
        default=defaults.BATCH_SECONDS,
        help="seconds between batches",
    )
    options.add_argument(
        "--backlog",
        action="store_true",
        help="work off what is there without pauses, then end",
    )


def _search_options(options: ArgumentParser) -> None:
    for name in ("food", "city", "state"):
        options.add_argument(f"--{name}", default="")


def _layout_options(first_kind: str, second_kind: str, options: ArgumentParser) -> None:
    for kind in (first_kind, second_kind):
        options.add_argument(
            f"--{kind}-layout",
            type=partial(_layout, kind),
            default=LAYOUTS[kind],
            metavar="NAME,NAME,...",
            help=f"the column names of {kind} files that have no header",
        )


def _layout(kind: str, header: str) -> Layout:
    names = header.split(",")
    if missing := [name for name in LAYOUTS[kind] if name not in names]:
        raise argparse.ArgumentTypeError(f"{header!r} lacks {', '.join(missing)}")
    return {name: names.index(name) for name in LAYOUTS[kind]}


def _connector_options(options: ArgumentParser) -> None:
    options.add_argument("--format", required=True, help="the name of the data source")
    options.add_argument(
        "--option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )


def _vicinity_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--category", default="", help="a case-sensitive part of the categories"
    )
    options.add_argument(
        "--position",
        type=float,
        nargs=2,
        default=defaults.POSITION,
        metavar=("LAT", "LON"),
    )
    options.add_argument("--radius-km", type=float, default=defaults.RADIUS_KM)


def _list_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--top", type=int, default=defaults.TOP_K, help="entries per list"
    )


def _model_options(options: ArgumentParser) -> None:
    for name, default in vars(Settings()).items():
        options.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help="default: %(default)s",
        )


def _query_options(options: ArgumentParser) -> None:
    queries = discover_queries()
    options.add_argument("name", choices=queries, metavar="NAME")
    options.add_argument("--output", metavar="PATH")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in queries.items()
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return name, value


def _build_broker(spark: SparkSession, args: Namespace) -> Broker:
    return (
        KafkaBroker(spark, args.kafka)
        if args.kafka
        else FolderBroker(spark, args.topics)
    )


def _build_connector(args: Namespace) -> Connector:
    return Connector(args.format, dict(args.option))


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.progress, None if args.backlog else args.interval)


def _build_nearby_query(args: Namespace) -> index.Vicinity:
    return index.Vicinity(args.category, tuple(args.position), args.radius_km)


def _build_settings(args: Namespace) -> Settings:
    return Settings(args.rank, args.iterations, args.regularization, args.seed)


def _print_top_k(entries: DataFrame, *columns: str) -> None:
    """Print one top-k list in rank order."""
    for _, line in sorted(entries.select("rank", F.concat_ws(" ", *columns)).collect()):
        print(line)
