"""Full build of the five star schema tables from raw song and log JSON."""

import logging
import uuid
from collections.abc import Callable, Collection
from contextlib import ExitStack, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.activity import filter_plays
from playlake.operators.joins import prefer_shuffled_hash_join
from playlake.plans.dimensions import (
    build_artists_dim,
    build_date_dim,
    deduplicate_song_records,
    count_plays_by_second,
    build_songs_dim,
    build_users_dim,
)
from playlake.plans.facts import build_songplays
from playlake.plans.incremental import get_batch_markers
from playlake.plans.lake import Lake
from playlake.session import run_concurrently, get_shuffle_parallelism
from playlake.sources.delivery import Delivery
from playlake.sources.records import read_logs, read_songs
from playlake.sources.schemas import NESTED_LOG_PATTERN, SONG_PATTERN
from playlake.storage.table import ParquetTable, validate_file_name
from playlake.storage.workspace import cached, staged

logger = logging.getLogger(__name__)

_PLAY_COLUMNS = (
    "ts",
    "sessionid",
    "song",
    "level",
    "firstname",
    "lastname",
    "gender",
    "location",
    "useragent",
)
STAR_LOG_COLUMNS = ("page", "userid", *_PLAY_COLUMNS)


def spread_over_folders(songs: DataFrame) -> DataFrame:
    """Repartition songs for a write partitioned by year and artist.

    Range partitioning keeps a small table partition in one file and spreads a skewed one across
    tasks. The task count is fixed because the main cost is opening files, which AQE ignores.
    """
    num_partitions = get_shuffle_parallelism(songs.sparkSession)
    return songs.repartitionByRange(
        num_partitions, "year", "artist_id", F.xxhash64(*songs.columns)
    )


class StarSchemaBuild:
    """A resumable build of the star schema that fully overwrites each table it writes.

    Each completed table gets a `build_id` marker. To resume an interrupted build, rerun it with
    the same ID and input: marked tables are skipped and the rest are written from scratch.
    `tables` limits the build to the named tables. After an incremental load, the three log-derived
    tables must be rebuilt together, or they would reflect different sets of plays.
    """

    def __init__(
        self,
        lake: Lake,
        build_id: str | None = None,
        tables: Collection[str] | None = None,
    ) -> None:
        all_tables = {table.name for table in lake.star}
        self.lake = lake
        self.build_id = validate_file_name(build_id or uuid.uuid4().hex)
        self.tables = all_tables if tables is None else set(tables)
        self._stamp = f"_BUILD_{self.build_id}"
        if self.tables - all_tables:
            raise ValueError(
                f"not tables of the star: {', '.join(sorted(self.tables - all_tables))}"
            )
        log_tables = {
            table.name for table in (lake.users_dim, lake.date_dim, lake.songplays)
        }
        started_markers, _ = get_batch_markers(lake)
        if (
            self.tables & log_tables
            and log_tables - self.tables
            and started_markers.exists()
        ):
            raise ValueError(
                f"after a load, rebuild {', '.join(sorted(log_tables))} together"
            )

    def from_deliveries(
        self,
        songs: Delivery,
        logs: Delivery,
        song_pattern: str = SONG_PATTERN,
        log_pattern: str = NESTED_LOG_PATTERN,
    ) -> None:
        """Build from raw JSON. Songs are written first because the fact table reads songs_dim."""

        def write_song_tables() -> None:
            if self._songs_are_due():
                self.song_stage(read_songs(songs, song_pattern))

        if self._logs_are_due():
            events = read_logs(logs, log_pattern, columns=STAR_LOG_COLUMNS)
            self.log_stage(events, while_reading=write_song_tables)
        else:
            write_song_tables()

    def from_archive(self, records: DataFrame, events: DataFrame) -> None:
        """Build from typed, columnar song records and log events."""

        def write_song_tables() -> None:
            if self._songs_are_due():
                self.song_stage(records)

        if self._logs_are_due():
            self.log_stage(events, read_once=False, while_reading=write_song_tables)
        else:
            write_song_tables()

    def song_stage(self, records: DataFrame) -> None:
        """Write songs_dim and artists_dim, reading the many song files only once."""
        lake = self.lake
        # Cache only when writing both tables; caching all ten fields for one is not worth the cost.
        should_cache = self._is_due(lake.songs_dim) and self._is_due(lake.artists_dim)
        with (cached if should_cache else nullcontext)(
            deduplicate_song_records(records)
        ) as deduped:
            run_concurrently(
                lake.spark,
                self._step(
                    lake.songs_dim,
                    lambda: spread_over_folders(build_songs_dim(deduped)),
                ),
                self._step(
                    lake.artists_dim,
                    lambda: build_artists_dim(deduped).hint("rebalance"),
                ),
            )

    def log_stage(
        self,
        events: DataFrame,
        read_once: bool = True,
        while_reading: Callable[[], None] = lambda: None,
    ) -> None:
        """Write users_dim, date_dim and songplays.

        These tables require several scans of a few columns each. With `read_once`, plays are first
        written to a columnar staging table so the JSON is parsed only once. Per-second play counts
        are staged separately and reused by date_dim and songplays. `while_reading` runs
        concurrently with staging, before any of these tables is written; the song stage leaves
        most cores free for staging.
        """
        lake = self.lake
        projected = filter_plays(events).select("user_id", *_PLAY_COLUMNS)
        with prefer_shuffled_hash_join(lake.spark), ExitStack() as stack:

            def stage_inputs() -> tuple[DataFrame, DataFrame | None]:
                plays = (
                    stack.enter_context(staged(projected, "plays"))
                    if read_once
                    else projected
                )
                if not self._is_due(lake.songplays):
                    return plays, None
                return plays, stack.enter_context(
                    staged(count_plays_by_second(plays), "seconds")
                )

            (plays, counts), _ = run_concurrently(
                lake.spark, stage_inputs, while_reading
            )
            if self._is_due(lake.songplays) and not lake.songs_dim.folder.exists():
                raise FileNotFoundError(
                    f"{lake.root} has no songs_dim; run the song stage first"
                )
            run_concurrently(
                lake.spark,
                self._step(lake.users_dim, lambda: build_users_dim(plays)),
                self._step(lake.date_dim, lambda: build_date_dim(plays, counts)),
                self._step(
                    lake.songplays,
                    lambda: build_songplays(
                        plays, lake.songs_dim.read(), counts=counts
                    ),
                ),
            )

    def _songs_are_due(self) -> bool:
        return self._is_due(self.lake.songs_dim, self.lake.artists_dim)

    def _logs_are_due(self) -> bool:
        return self._is_due(
            self.lake.users_dim, self.lake.date_dim, self.lake.songplays
        )

    def _is_due(self, *tables: ParquetTable) -> bool:
        return any(
            t.name in self.tables and not t.folder.has(self._stamp) for t in tables
        )

    def _step(
        self, table: ParquetTable, build_df: Callable[[], DataFrame]
    ) -> Callable[[], None]:
        def write_if_pending() -> None:
            if self._is_due(table):
                logger.info("build %s: writing %s", self.build_id, table.path)
                table.replace(build_df())
                table.folder.mark(self._stamp)

        return write_if_pending
