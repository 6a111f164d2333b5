"""Run the jobs and queries from the command line.

Every setting can also be given as a variable, such as PULSELOOM_SOURCE for --source, and for one
ingest job alone, such as PULSELOOM_RAW_OUTPUT.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs import recordings, upkeep
from pulseloom.models.novelty import NoveltyModel
from pulseloom.models.store import save_model
from pulseloom.operators.beats import complete
from pulseloom.plans import all_queries
from pulseloom.schemas import JOBS, TABLE_SCHEMAS
from pulseloom.session import build_session
from pulseloom.settings import Settings
from pulseloom.sources.log import TableLog
from pulseloom.sources.sinks import VersionedTable
from pulseloom.sources.tables import (
    read_archive_lines,
    read_progress_files,
    read_table,
    stream_files,
)
from pulseloom.streaming import monitors
from pulseloom.streaming.ingest import start_ingest
from pulseloom.streaming.scoring import OnlineClassifier, NoveltyScorer
from pulseloom.streaming.windows import WindowAssembler

MONITORS = {
    "health": monitors.PartitionHealth,
    "labels": monitors.LabelMinuteCounts,
    "sessions": monitors.PartitionSessions,
    "first-copies": monitors.FirstCopies,
}


def ingest(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run an ingest job once on the messages that it has not yet taken."""
    job = settings.open_job(spark, args.job)
    if args.adopt:
        job.adopt(read_progress_files(spark, args.adopt, args.job))
    batch = job.run(args.max_offsets)
    print(json.dumps({"job": args.job, "batch": asdict(batch) if batch else None}))


def _read_log_stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> DataFrame:
    return settings.open_log(spark).stream(**dict(args.source_option))


def stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run an ingest job as a stream."""
    sinks = settings.open_sinks(spark, args.job)
    checkpoint = settings.checkpoint(args.job)
    log = _read_log_stream(spark, settings, args)
    start_ingest(log, sinks, checkpoint, args.every).awaitTermination()


def monitor(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Keep a running result over the log up to date, and show it once caught up."""
    running = MONITORS[args.kind](spark, args.into)
    running.start(
        _read_log_stream(spark, settings, args), args.every
    ).awaitTermination()
    running.result().show()


def fit_novelty(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Learn from the feature table what ordinary beats look like, and save the model."""
    model = NoveltyModel.fit(complete(settings.open_table(spark).read()))
    save_model(spark, args.into, model)
    print(json.dumps({"fitted_beats": model.fitted_beats}))


def score(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Score each arriving beat with a saved novelty model."""
    scorer = NoveltyScorer(spark, args.into, args.model)
    scorer.start(_read_log_stream(spark, settings, args), args.every).awaitTermination()


def learn(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Classify each arriving batch of beats, then learn from its labels."""
    codes = spark.read.schema(TABLE_SCHEMAS["label_codes"]).parquet(args.label_codes)
    learner = OnlineClassifier(spark, args.into, codes)
    learner.start(
        _read_log_stream(spark, settings, args), args.every
    ).awaitTermination()


def assemble(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Put arriving sample rows together into segments of 200 samples."""
    samples = stream_files(
        spark, args.samples, TABLE_SCHEMAS["ecg_samples"], **dict(args.source_option)
    )
    WindowAssembler(spark, args.into).start(samples, args.every).awaitTermination()


def _read_recording_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("ecg_samples", "ecg_annotations")
    ]


def _open_table_and_quarantine(spark: SparkSession, uri: str) -> list[VersionedTable]:
    return [VersionedTable(spark, f"{uri}/{name}") for name in ("table", "quarantine")]


def publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Cut a segment around each annotation of a folder's recordings and send it to the log."""
    recordings.publish(
        *_read_recording_tables(spark, args.data_dir),
        settings.open_log(spark),
        args.batch,
    )


def build_features(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Write the features around each annotation of a folder's recordings, bypassing the log."""
    table, quarantine = _open_table_and_quarantine(spark, args.into)
    recordings.build_features(
        *_read_recording_tables(spark, args.data_dir), table, quarantine
    )
    print(table.location())


def backfill(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Rebuild the feature rows from the archive."""
    table, quarantine = _open_table_and_quarantine(spark, args.into)
    lines = read_archive_lines(spark, settings.location("archive"))
    upkeep.backfill_features(lines, table, quarantine)
    print(table.location())


def compact_archive(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Write the archive's distinct records as a Parquet table by day."""
    table, quarantine = _open_table_and_quarantine(spark, args.into)
    lines = read_archive_lines(spark, settings.location("archive"))
    upkeep.compact_archive(lines, table, quarantine)
    print(table.location())


def compact_features(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Rewrite the feature table by day without repeated rows, in place or as a copy elsewhere."""
    if not args.into:
        settings.open_table(spark).compact()
        return
    table = VersionedTable(spark, args.into)
    beats = settings.open_table(spark).read().withColumnRenamed("timestamp", "sent_at")
    upkeep.compact_features(
        beats.withColumn("beat_id", F.monotonically_increasing_id()), table
    )
    print(table.location())


def replay_archive(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Publish the archived records that the log no longer holds to another, in order of sending."""
    log = settings.open_log(spark)
    lines = read_archive_lines(spark, settings.location("archive"))
    upkeep.replay_archive(
        lines, log.read(log.bounds()), TableLog(spark, args.into, settings.topic)
    )


def upsert(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Merge the features of new and corrected segments into the feature table."""
    segments = spark.read.schema(TABLE_SCHEMAS["ecg_segments"]).parquet(args.segments)
    upkeep.merge_segments(
        segments, settings.open_table(spark), VersionedTable(spark, args.rejects)
    )


def query(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.into:
        result.write.parquet(args.into)
    else:
        result.show()


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, argparse.ArgumentParser]:
    """The options of all commands, and those of the streaming ones."""
    places, streaming = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    group = places.add_argument_group("settings")
    for setting in fields(Settings):
        group.add_argument("--" + setting.name.replace("_", "-"), **setting.metadata)

    streaming.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    streaming.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's source, such as maxOffsetsPerTrigger 1000000",
    )
    return places, streaming


def _build_into_parser(meaning: str) -> argparse.ArgumentParser:
    parent = argparse.ArgumentParser(add_help=False)
    parent.add_argument("--into", required=True, help=meaning)
    return parent


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pulseloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    places, streaming = _build_parent_parsers()
    kept = _build_into_parser("the folder of the checkpoint and the result")
    versioned = _build_into_parser("the folder of the new table's versions")

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        about = run.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=[places, *parents]
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(ingest)
    option("job", choices=JOBS)
    option(
        "--adopt",
        metavar="FILE",
        help="progress saved elsewhere, to start the first run from",
    )
    option(
        "--max-offsets",
        type=_positive,
        help="per partition; the next run takes the rest",
    )

    command(stream, streaming)("job", choices=JOBS)

    command(monitor, streaming, kept)("kind", choices=MONITORS)
    command(fit_novelty)(
        "--into", required=True, help="the folder of the model's versions"
    )
    command(score, streaming, kept)("model", help="the folder that fit-novelty wrote")
    command(learn, streaming, kept)(
        "label_codes", help="a Parquet table like label_codes"
    )
    command(assemble, streaming, kept)(
        "samples", help="a Parquet folder like ecg_samples"
    )

    option = command(publish)
    option("data_dir")
    option(
        "--batch", required=True, help="a name; a Parquet log takes each name only once"
    )

    command(build_features, versioned)("data_dir")
    command(backfill, versioned)
    command(compact_archive, versioned)
    command(compact_features)("--into", help="the folder of a copy's versions")
    command(replay_archive)(
        "--into", required=True, help="the folder of the log to fill"
    )

    option = command(upsert)
    option("segments", help="a Parquet table like ecg_segments")
    option(
        "--rejects", required=True, help="the folder for segments that cannot be merged"
    )

    option = command(query)
    option("name", choices=all_queries(), metavar="name", help="one of: %(choices)s")
    option("data_dir")
    option(
        "--into",
        help="a new folder for the result as Parquet; without it, show some rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    flags = {
        each.name: value
        for each in fields(Settings)
        if (value := getattr(args, each.name))
    }
    settings = Settings(
        **Settings.in_environment(job=getattr(args, "job", None)) | flags
    )
    args.run(build_session(settings.session_options()), settings, args)
