"""Command-line interface with one subcommand per job. Run with Python or `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.stack import union_with_label
from playlake.plans.archive import archive_batch
from playlake.plans.backfill import backfill_month, filter_plays_by_month
from playlake.plans.build import STAR_LOG_COLUMNS, StarSchemaBuild
from playlake.plans.compaction import compact_songs
from playlake.plans.erasure import get_closed_accounts, erase_users
from playlake.plans.incremental import load_batch
from playlake.plans.lake import Lake
from playlake.plans.refresh import refresh_star
from playlake.plans.upserts import (
    get_latest_song_versions,
    get_latest_user_states,
    merge,
)
from playlake.quality.integrity import check_star_integrity
from playlake.quality.quarantine import quarantine_logs, quarantine_songs
from playlake.registry import Query, discover_queries
from playlake.session import get_session
from playlake.sources.delivery import Delivery, FolderDelivery
from playlake.sources.inputs import Inputs
from playlake.sources.records import read_logs, read_songs, stream_logs
from playlake.sources.schemas import FLAT_LOG_PATTERN, NESTED_LOG_PATTERN, SONG_PATTERN
from playlake.storage.workspace import (
    drop_work_tables,
    materialize,
    get_shared_folder,
    staged,
)
from playlake.streaming.aggregates import CurrentUsers, HourlyPlays, TrendingTitles
from playlake.streaming.conversions import AdvertConversions
from playlake.streaming.ingest import LiveSongplays, LogIngest, UniqueEvents
from playlake.streaming.spells import ListeningSpells

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAM_JOBS = {
    "log_ingest": LogIngest,
    "live_songplays": LiveSongplays,
    "unique_events": UniqueEvents,
    "hourly_plays": HourlyPlays,
    "trending_titles": TrendingTitles,
    "current_users": CurrentUsers,
    "listening_spells": ListeningSpells,
    "advert_conversions": AdvertConversions,
}
_MAX_DISPLAY_ROWS = 200
_PARAM_PARSERS = {int: int, date: date.fromisoformat}


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the five star schema tables from raw song and log JSON."""
    lake = Lake(spark, args.lake)
    songs = _get_song_delivery(spark, args)
    logs = _get_log_delivery(spark, args)
    star_build = StarSchemaBuild(lake, args.build_id, args.only)
    star_build.from_deliveries(songs, logs, args.song_pattern, args.log_pattern)
    _write_or_show(lake.row_counts(), args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load a batch of log files into the star schema."""
    lake = Lake(spark, args.lake)
    with staged(_read_log_events(spark, args), "events") as events:
        load_batch(lake, args.batch, events, lake.songs_dim.read())


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill one month of songplays from the logs and the existing songs_dim."""
    lake = Lake(spark, args.lake)
    year_month = (args.month.year, args.month.month)
    with staged(
        filter_plays_by_month(_read_log_events(spark, args), *year_month), "plays"
    ) as plays:
        backfill_month(lake, *year_month, plays, lake.songs_dim.read())


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase users from the star schema if the logs show that they closed their account."""
    _write_or_show(
        erase_users(
            Lake(spark, args.lake), get_closed_accounts(_read_log_events(spark, args))
        ),
        args,
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a delivery into `catalog` (one row per song) and `accounts` (one row per user)."""
    lake = Lake(spark, args.lake)
    songs = get_latest_song_versions(
        read_songs(_get_song_delivery(spark, args), args.song_pattern)
    )
    users = get_latest_user_states(_read_log_events(spark, args))
    merge_results = {
        "catalog": merge(lake.catalog, songs),
        "accounts": merge(lake.accounts, users),
    }
    change_counts = (
        union_with_label("table_name", merge_results)
        .groupBy("table_name", "change")
        .count()
    )
    _write_or_show(change_counts.orderBy("table_name", "change"), args)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to the typed archive used by the named queries."""
    raw_lines = _read_raw_lines(spark, args)
    archive_batch(Inputs(spark, args.data), args.batch, *raw_lines, args.delivered_on)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a delivery and refresh all five star schema tables from the archive."""
    archive(spark, args)
    lake = Lake(spark, args.lake)
    refresh_star(lake, Inputs(spark, args.data), args.batch)
    _write_or_show(lake.row_counts(), args)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the fact table for key uniqueness, referential integrity and missing repeat rows."""
    report = materialize(check_star_integrity(Lake(spark, args.lake)), "integrity")
    _write_or_show(report, args)
    if not report.filter("n_violations > 0").isEmpty():
        raise SystemExit(f"the star in {args.lake} breaks its rules")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of songs_dim to songs_by_year, with a few large files per year."""
    _write_or_show(compact_songs(Lake(spark, args.lake)).orderBy("year"), args)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a delivery and split it into accepted and quarantined records."""
    lake = Lake(spark, args.lake)
    songs = quarantine_songs(
        _get_song_delivery(spark, args), lake.path("checked_songs")
    )
    logs = quarantine_logs(_get_log_delivery(spark, args), lake.path("checked_logs"))
    rejected = union_with_label(
        "dataset", {"songs": songs.rejected, "logs": logs.rejected}
    )
    _write_or_show(
        rejected.groupBy("dataset", "reason").count().orderBy("dataset", "reason"), args
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over incoming log files, resuming from its last checkpoint."""
    lake = Lake(spark, args.lake)
    job_cls = STREAM_JOBS[args.job]
    logs = _get_log_delivery(spark, args)
    pattern = args.log_pattern
    source = (
        logs.stream(pattern) if job_cls is LogIngest else stream_logs(logs, pattern)
    )
    extra_args = [lake] if job_cls is LiveSongplays else []
    job_cls(spark, lake.path(args.job), *extra_args).start(
        source, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over the tables in a data directory."""
    query_fn = discover_queries()[args.name]
    _write_or_show(
        query_fn(spark, args.data, **_parse_query_params(query_fn, args.set)), args
    )


def _parse_query_params(query_fn: Query, settings: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` settings into query keyword arguments, inferring types from defaults."""
    _, _, *extra_params = inspect.signature(query_fn).parameters.values()
    parsers = {p.name: _PARAM_PARSERS.get(type(p.default), str) for p in extra_params}
    raw_values = {
        name: value
        for name, _, value in (setting.partition("=") for setting in settings)
    }
    if raw_values.keys() - parsers.keys():
        raise SystemExit(
            f"{query_fn.__name__} takes {', '.join(parsers) or 'no parameters'}"
        )
    return {name: parsers[name](value) for name, value in raw_values.items()}


def _get_song_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    if args.packed:
        return Inputs(spark, args.input).song_delivery()
    return FolderDelivery(spark, args.input)


def _get_log_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    if args.packed:
        return Inputs(spark, args.input).log_delivery()
    return FolderDelivery(spark, args.input)


def _read_log_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    events = read_logs(
        _get_log_delivery(spark, args), args.log_pattern, columns=STAR_LOG_COLUMNS
    )
    return events.select(*STAR_LOG_COLUMNS)


def _read_raw_lines(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    songs = _get_song_delivery(spark, args).read(args.song_pattern)
    return songs, _get_log_delivery(spark, args).read(*args.log_patterns)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


_ARGUMENTS = {
    "--input": {"required": True, "help": "folder with song_data/ and log_data/"},
    "--packed": {
        "action": "store_true",
        "help": "the input folder holds song_files.parquet and log_lines.parquet instead",
    },
    "--song-pattern": {"default": SONG_PATTERN, "help": "default: %(default)s"},
    "--log-pattern": {"default": NESTED_LOG_PATTERN, "help": "default: %(default)s"},
    "--log-patterns": {
        "nargs": "+",
        "default": (NESTED_LOG_PATTERN, FLAT_LOG_PATTERN),
        "help": "default: both the nested and the flat layout",
    },
    "--delivered-on": {
        "type": date.fromisoformat,
        "help": "for files with no day in their name",
    },
    "--lake": {"required": True, "help": "folder of the lake's tables"},
    "--data": {
        "required": True,
        "help": "folder of the archive and the other input tables",
    },
    "--build-id": {"help": "give a stopped build's id again to restart it"},
    "--only": {"nargs": "+", "metavar": "TABLE", "help": "write just these tables"},
    "--batch": {
        "required": True,
        "help": "a name for the batch; it is added only once",
    },
    "--month": {"required": True, "type": _month, "help": "such as 2020-11"},
    "job": {"choices": STREAM_JOBS},
    "--every": {"help": "such as '5 minutes'; without it, stop when caught up"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "--set": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME=VALUE",
        "help": "query parameters",
    },
    "--output": {"help": "new folder for the result; without it, print the first rows"},
}
_LOG_ARGS = ("--input", "--packed", "--log-pattern")
_DELIVERY_ARGS = (
    "--input",
    "--packed",
    "--song-pattern",
    "--log-patterns",
    "--delivered-on",
)
_COMMANDS: dict[Command, Sequence[str]] = {
    build: (*_LOG_ARGS, "--song-pattern", "--lake", "--build-id", "--only", "--output"),
    load: (*_LOG_ARGS, "--lake", "--batch"),
    backfill: (*_LOG_ARGS, "--lake", "--month"),
    erase: (*_LOG_ARGS, "--lake", "--output"),
    upsert: (*_LOG_ARGS, "--song-pattern", "--lake", "--output"),
    archive: (*_DELIVERY_ARGS, "--data", "--batch"),
    refresh: (*_DELIVERY_ARGS, "--data", "--batch", "--lake", "--output"),
    check: ("--lake", "--output"),
    compact: ("--lake", "--output"),
    validate: ("--input", "--packed", "--lake", "--output"),
    stream: ("job", *_LOG_ARGS, "--lake", "--every"),
    query: ("name", "--data", "--set", "--output"),
}


def make_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playlake", description="A music-streaming data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    spark = get_session(f"playlake {args.command.__name__}")
    logger.info("work tables go below %s", get_shared_folder(spark))
    args.command(spark, args)
    drop_work_tables(spark)
