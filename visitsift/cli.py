"""Train and serve spam models. Topics are Kafka topics if --servers is given, and folders otherwise."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitsift.jobs import datasets, serving, training
from visitsift.ml.recipes import PRESETS, model_name
from visitsift.ml.registry import ModelRegistry
from visitsift.plans.catalog import named_queries
from visitsift.sources.topics import FolderTopic, Topic, open_topic
from visitsift.streaming import live_tables, messages, reply_delays, retraining, scorers
from visitsift.streaming.runs import StreamRun

Command = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS = {
    "train": {"required": True, "help": "labelled CSV file, or a folder of them"},
    "visits": {
        "required": True,
        "help": "CSV file of visits to score, or a folder of them",
    },
    "models": {"required": True, "help": "registry folder"},
    "input": {"required": True, "help": "topic of visit messages"},
    "output": {"required": True, "help": "topic of replies"},
    "folder": {
        "required": True,
        "help": "this run's own folder; pass it again to resume the run",
    },
    "servers": {"help": "Kafka bootstrap servers, separated by commas"},
    "kafka": {
        "type": lambda setting: tuple(setting.partition("=")[::2]),
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "an option for Spark's Kafka connector, such as kafka.linger.ms=1; may be repeated",
    },
    "archive": {
        "help": "move answered files of a folder topic here; only if nothing else reads that topic"
    },
    "every": {
        "help": "keep running at this interval, such as '10 seconds', instead of ending when drained"
    },
    "preset": {
        "choices": sorted(PRESETS),
        "default": "shallow",
        "help": "which network (default: shallow)",
    },
    "hidden": {
        "type": int,
        "nargs": "+",
        "help": "other hidden widths than the preset's",
    },
    "keep": {
        "type": float,
        "nargs": "*",
        "help": "other dropout keep rates, one per hidden layer or none",
    },
    "epochs": {"type": int, "help": "another number of epochs than the preset's"},
    "batch-size": {
        "type": int,
        "help": "another number of rows per step than the preset's",
    },
    "learning-rate": {"type": float, "help": "another step size than the preset's"},
    "workers": {"type": int, "help": "how many tasks share each batch (default: 8)"},
    "start-version": {
        "type": int,
        "help": "start from this registered version's weights instead of random ones",
    },
    "patience": {
        "type": int,
        "help": "stop after this many epochs without a better validation result",
    },
    "output-bias": {
        "type": float,
        "help": "starting bias of the output, usually the log odds of spam",
    },
    "version": {"type": int, "required": True, "help": "version id to return to"},
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted values; each file is read by one task",
    },
    "name": {
        "required": True,
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"required": True, "help": "folder of tables"},
    "save": {
        "help": "write the whole result to this new folder instead of showing its first rows"
    },
}
_BROKER_OPTIONS = ("servers", "kafka")
_TRAINING_OPTIONS = (
    "hidden",
    "keep",
    "epochs",
    "batch-size",
    "learning-rate",
    "workers",
    "patience",
    "output-bias",
)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and register a model, then use it to score the input topic."""
    locations = (args.train, args.models, args.input, args.output, args.servers)
    stream = serving.train_and_serve(
        spark,
        *locations,
        preset=args.preset,
        every=args.every,
        kafka_options=_get_kafka_options(args),
    )
    _await_all(stream)


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write standardised train, validation and test sets, and their scaler."""
    datasets.prepare_dataset(spark, args.train, args.folder)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a network and register it as a new version."""
    overrides = {
        name: getattr(args, name)
        for name in (option.replace("-", "_") for option in _TRAINING_OPTIONS)
    }
    config = replace(
        PRESETS[args.preset],
        **{name: value for name, value in overrides.items() if value is not None},
    )
    registry = ModelRegistry(spark, args.models)
    training.train_from_file(
        args.train,
        registry,
        model_name(args.preset),
        config,
        args.folder,
        args.start_version,
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a new version whenever labelled files arrive in the training folder."""
    registry = ModelRegistry(spark, args.models)
    name = model_name(args.preset)
    config = PRESETS[args.preset]
    ingest_dir = f"{args.folder}/intake"
    _await_all(
        retraining.train_on_arrival(
            args.train, registry, name, ingest_dir, _build_stream_run(args), config
        )
    )


def rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish an earlier model version as the latest."""
    ModelRegistry(spark, args.models).republish(model_name(args.preset), args.version)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a file of visits to the input topic."""
    messages.publish_visits(
        spark,
        args.visits,
        _open_topic_from_args(args.input, args),
        multiline=args.multiline,
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the input topic, switching to each new model version as it is registered."""
    if args.archive and args.servers:
        raise ValueError("only folder topics are archived; Kafka has its own retention")
    visits = (
        FolderTopic(args.input, archive=args.archive)
        if args.archive
        else _open_topic_from_args(args.input, args)
    )
    replies = _open_topic_from_args(args.output, args)
    registry = ModelRegistry(spark, args.models)
    name = model_name(args.preset)
    wait_seconds = float("inf") if args.every else 0
    _await_all(
        scorers.score_with_current_version(
            visits, replies, registry, name, _build_stream_run(args), wait_seconds
        )
    )


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drain the output topic into CSV files in FOLDER/results."""
    topic = _open_topic_from_args(args.output, args)
    folder = args.folder
    _await_all(
        messages.collect_replies(
            spark,
            topic,
            f"{folder}/results",
            f"{folder}/quarantine",
            _build_stream_run(args),
        )
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and score one file of visits, and collect the replies in FOLDER/results."""
    model = ModelRegistry(spark, args.models).load(model_name(args.preset))
    serving.score_file(spark, args.visits, model, args.folder, multiline=args.multiline)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain live tables of spam per hour, predictions per user and reply latency in FOLDER."""
    visits_df, replies_df = (
        _open_topic_from_args(address, args).stream(spark)
        for address in (args.input, args.output)
    )
    model = ModelRegistry(spark, args.models).load(model_name(args.preset))

    def build_sink_args(table: str) -> tuple[str, StreamRun]:
        return f"{args.folder}/{table}", StreamRun(
            f"{args.folder}/checkpoints/{table}", args.every
        )

    _await_all(
        live_tables.hourly_flags(visits_df, model, *build_sink_args("hours")).query,
        live_tables.user_verdicts(visits_df, model, *build_sink_args("users")).query,
        reply_delays.track_reply_delays(
            visits_df, replies_df, *build_sink_args("delays")
        ).query,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder, and save or show its result."""
    result_df = named_queries()[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


_COMMANDS: dict[Command, Sequence[str]] = {
    run: ("train", "models", "input", "output", *_BROKER_OPTIONS, "preset", "every"),
    prepare: ("train", "folder"),
    train: ("train", "models", "folder", "preset", "start-version", *_TRAINING_OPTIONS),
    retrain: ("train", "models", "folder", "preset", "every"),
    rollback: ("models", "preset", "version"),
    publish: ("visits", "input", *_BROKER_OPTIONS, "multiline"),
    serve: (
        "models",
        "input",
        "output",
        "folder",
        *_BROKER_OPTIONS,
        "archive",
        "preset",
        "every",
    ),
    collect: ("output", "folder", *_BROKER_OPTIONS, "every"),
    score: ("visits", "models", "folder", "preset", "multiline"),
    watch: ("models", "input", "output", "folder", *_BROKER_OPTIONS, "preset", "every"),
    query: ("name", "data", "save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("visitsift").setLevel(logging.INFO)
    args.command(
        SparkSession.builder.appName(
            f"visitsift {args.command.__name__}"
        ).getOrCreate(),
        args,
    )


def _get_kafka_options(args: argparse.Namespace) -> dict[str, str]:
    return dict(args.kafka or ())


def _open_topic_from_args(address: str, args: argparse.Namespace) -> Topic:
    return open_topic(address, args.servers, _get_kafka_options(args))


def _build_stream_run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(f"{args.folder}/checkpoint", args.every)


def _await_all(*streams: StreamingQuery) -> None:
    """Block until all streaming queries terminate, and raise as soon as one fails."""
    running = list(streams)
    while running:
        running = [stream for stream in running if not stream.awaitTermination(1)]
