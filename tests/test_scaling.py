"""Query plan properties that matter only at scale, verified on small datasets."""

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.activity import filter_plays, get_session_transitions
from playlake.functions.clock import HOUR_MS
from playlake.models import embeddings
from playlake.models.recommendations import recommend
from playlake.operators.cube import distinct_cube
from playlake.operators.joins import find_hot_keys, lookup_join, salted_lookup_join
from playlake.operators.ranking import top_k
from playlake.operators.repeat import repeat_rows
from playlake.plans.build import StarSchemaBuild, spread_over_folders
from playlake.plans.dimensions import build_date_dim, build_songs_dim
from playlake.plans.facts import build_songplays
from playlake.plans.incremental import (
    _count_new_and_stored_plays,
    build_incremental_facts,
)
from playlake.plans.queries import songplays_fact, songs_dim
from playlake.quality.integrity import _check_key_uniqueness
from playlake.quality.profiles import build_delivery_report
from playlake.reports.mart import song_audience
from playlake.reports.queries import star_month_report
from playlake.session import preferring
from playlake.sources.inputs import Inputs
from playlake.sources.records import read_logs
from playlake.storage.table import ParquetTable
from tests.compare import assert_matches_reference_sql, assert_rows_equal
from tests.datasets import make_event, make_events_df, song, make_songs_df


@pytest.fixture(autouse=True)
def as_on_large_data(configure):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def inputs(spark, awkward_data):
    return Inputs(spark, awkward_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def at_each_write(monkeypatch):
    """Return a helper that records `observe(df)` just before each named table is overwritten."""

    def spy_on_writes(observe, *table_names):
        observations = {}
        original_replace = ParquetTable.replace

        def replace_spy(table, df):
            if table.name in table_names:
                observations[table.name] = observe(df)
            original_replace(table, df)

        monkeypatch.setattr(ParquetTable, "replace", replace_spy)
        return observations

    return spy_on_writes


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(90_000, numPartitions=64).select(key.alias("key"))


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(5_000).toDF("key")
    assert largest_partition_share(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_share(
            salted_lookup_join(
                skewed, lookup_df, ["key"], find_hot_keys(skewed, ["key"])
            )
        )
        < 1 / 4
    )


def test_hot_keys_are_detected_by_row_share_regardless_of_key_count(spark, configure):
    df = spark.range(500_000)
    assert find_hot_keys(df, [F.col("id") % 100]) == []
    configure({"spark.sql.shuffle.partitions": "200"})
    skewed_key = F.when(F.col("id") % 2 == 0, F.col("id") % 100).otherwise(F.col("id"))
    assert len(find_hot_keys(df, [skewed_key])) == 50


def test_lookup_join_splits_skewed_partition_when_joined_to_own_aggregate(
    skewed, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = skewed.withColumn("payload", F.rand(0))
    totals = skewed.groupBy("key").count()
    assert "skew=true" not in plan_of(df.join(totals, "key"))
    assert "skew=true" in plan_of(lookup_join(df, totals, ["key"]))


def test_repeat_rows_spreads_copies_across_partitions(spark):
    single_row_df = spark.range(1).withColumn("copies", F.lit(50_000))
    assert largest_partition_share(repeat_rows(single_row_df, "copies", ["id"])) < 1 / 4


def test_date_dim_spreads_hot_timestamp_across_partitions(spark):
    dates = build_date_dim(
        spark.range(50_000).select(F.lit(HOUR_MS).cast("long").alias("ts"))
    )
    assert_rows_equal(
        dates.groupBy("start_time").count(), [("1970-01-01 01:00:00", 50_000)]
    )
    assert largest_partition_share(dates) < 1 / 4


def test_large_artist_partition_is_written_by_multiple_tasks(spark):
    songs = spark.range(20_000).withColumns(
        {"year": F.lit(0), "artist_id": F.lit("A1")}
    )
    assert largest_partition_share(spread_over_folders(songs)) < 1 / 4


def test_large_single_hour_session_is_sorted_by_multiple_tasks(spark):
    constants = {"page": "NextSong", "userid": "1", "sessionid": 1, "song": "Hello"}
    events = spark.range(0, HOUR_MS, 100).toDF("ts")
    transitions = get_session_transitions(
        events.withColumns({c: F.lit(v) for c, v in constants.items()}), "song"
    )
    assert_rows_equal(
        transitions.groupBy(F.col("next_ts") - F.col("ts")).count(),
        [(100, 35_999), (None, 1)],
    )
    assert largest_partition_share(transitions.filter("next_ts > ts")) < 1 / 4


def test_top_k_applies_group_limit_before_shuffle(skewed, plan_of):
    plan = plan_of(
        top_k(skewed.withColumn("score", F.hash("key")), ["key"], ["score"], 3)
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_songplays_pushes_down_page_filter_and_prunes_columns(inputs, plan_of):
    plan = plan_of(
        build_songplays(
            filter_plays(inputs.log_events()), build_songs_dim(inputs.song_records())
        )
    )
    scans = [line for line in plan.splitlines() if "log_events" in line]
    assert all(
        "EqualTo(page,NextSong)" in scan and "firstname" not in scan for scan in scans
    )
    assert sorted(scan.endswith("struct<ts:bigint,page:string>") for scan in scans) == [
        False,
        True,
    ]
    assert not re.search("Cartesian|Python", plan)


@pytest.mark.parametrize("counts_fit", [True, False])
def test_plays_are_shuffled_by_second_only_if_counts_exceed_broadcast_limit(
    inputs, lake, plan_of, monkeypatch, counts_fit
):
    if not counts_fit:
        monkeypatch.setattr("playlake.plans.facts.MAX_CROWD_BYTES", 0)
    facts = build_songplays(
        filter_plays(inputs.log_events()), build_songs_dim(inputs.song_records())
    )
    plan = plan_of(facts)
    plan_above_scan = plan.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == (
        2 if counts_fit else 3
    )
    assert plan.count("BroadcastExchange") == counts_fit
    assert_matches_reference_sql(
        facts.select(lake.songplays.schema.names), songplays_fact, inputs.data_dir
    )


def test_incremental_load_filters_stored_facts_by_second_before_aggregating(
    spark, lake, plan_of
):
    stored_events = make_events_df(
        spark, *(make_event(ts=hour * HOUR_MS) for hour in range(50))
    )
    StarSchemaBuild(lake).from_archive(make_songs_df(spark, song()), stored_events)
    plays = filter_plays(
        make_events_df(spark, make_event(ts=HOUR_MS), make_event(ts=40 * HOUR_MS))
    )
    play_counts = _count_new_and_stored_plays(lake, "late", plays)
    plan = plan_of(
        build_incremental_facts(lake, "late", plays, lake.songs_dim.read(), play_counts)
    )

    plan_above_scan, _, scan = plan.partition(f"{lake.songplays.path}/")
    assert "Join" in plan_above_scan.rpartition("HashAggregate")[2]
    pushed_bounds = re.findall(r"ThanOrEqual\(start_time,(.*?)\)", scan.splitlines()[0])
    assert pushed_bounds == ["1970-01-01 01:00:00"] * 2 + ["1970-01-02 16:00:00"] * 2


def test_session_transitions_scan_log_once(inputs, plan_of):
    assert (
        plan_of(get_session_transitions(inputs.log_events(), "song")).count("FileScan")
        == 1
    )


def test_log_lines_are_parsed_once_regardless_of_filters(inputs, plan_of):
    plays = filter_plays(read_logs(inputs.log_delivery()), "user_id", "song", "ts")
    assert plan_of(plays).count("from_json") == 1


def test_monthly_report_prunes_other_month_partitions(spark, awkward_data):
    files = star_month_report(spark, awkward_data, 2020, 10).inputFiles()
    months = {
        re.search(r"year=.*month=\d+", file)[0]
        for file in files
        if "/songplays/" in file
    }
    assert months == {"year=2020/month=10"}


def test_recommendations_do_not_broadcast_per_title_tables(inputs, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = plan_of(recommend(inputs.log_events()))
    joins = re.findall(r"(\w+Join) .*(?:rank#|LeftAnti)", plan)
    assert set(joins) == {"SortMergeJoin"}


def test_song_audience_derives_weekday_without_joining_on_start_time(
    spark, lake, plan_of
):
    thursday = make_event(ts=HOUR_MS)
    saturday = make_event(ts=49 * HOUR_MS)
    events = make_events_df(spark, thursday, saturday)
    StarSchemaBuild(lake).from_archive(make_songs_df(spark, song()), events)
    audience = song_audience(lake).select("n_listens", "n_weekend")
    assert not re.search(r"Join .*start_time#", plan_of(audience))
    assert_rows_equal(audience, [(2, 1)])


def test_uniqueness_check_is_exact_without_shuffling_every_key(spark, plan_of):
    keys = [*range(-70, 200), 2**63 - 1, -(2**63), 63, 63, -1, None, None]
    result_df = _check_key_uniqueness(
        spark.createDataFrame([(key,) for key in keys], "songplay_id bigint")
    )
    assert "hashpartitioning(songplay_id" not in plan_of(result_df)
    assert_rows_equal(result_df, [(len(keys), 5)])


def test_cube_partition_count_scales_with_row_count(spark, plan_of):
    df = spark.range(3_000_000).select(
        *((F.col("id") % 2).alias(c) for c in [*"abcd", "item"])
    )
    cube = distinct_cube(df, [*"abcd"], "item")
    assert re.search(r"hashpartitioning\(item#\w+, 16\)", plan_of(cube))
    assert_rows_equal(
        cube.filter("rolled_up = 15").select("n_rows", "n_items"), [(3_000_000, 2)]
    )


def test_embeddings_are_independent_of_bundle_size_and_hot_keys(inputs, monkeypatch):
    def collect_embedding_values():
        titles = sorted(
            embeddings.embed_titles(inputs.log_events(), dimensions=4).collect()
        )
        return [value for title in titles for value in title.embedding]

    baseline = collect_embedding_values()
    monkeypatch.setattr(embeddings, "BUNDLE_TITLES", 2)
    monkeypatch.setattr(embeddings, "is_hot", lambda keys, _: F.col(*keys) % 2 == 0)
    assert collect_embedding_values() == pytest.approx(baseline)


def test_delivery_report_scales_partitions_and_deduplicates_resent_records(
    spark, plan_of
):
    template_df = make_events_df(spark, make_event()).drop("iteminsession")
    item_in_session = F.greatest(F.col("id") - 2_400_000, F.lit(0)).alias(
        "iteminsession"
    )
    events = (
        spark.range(2_500_000)
        .select(item_in_session)
        .crossJoin(F.broadcast(template_df))
    )
    report = build_delivery_report(events).select("n_new", "n_resent")
    assert re.search(r"hashpartitioning\(_hash#\w+, 10\)", plan_of(report))
    assert_rows_equal(report, [(100_000, 2_400_000)])


@pytest.mark.parametrize("appending", [False, True])
def test_task_starts_writing_before_all_rows_are_computed(spark, tmp_path, appending):
    n_rows = 300_000

    @F.udf("boolean")
    def file_exists_at_last_row(row_id):
        for _ in range(100 if row_id == n_rows - 1 else 0):
            if any(tmp_path.rglob("*.parquet")):
                return True
            time.sleep(0.2)
        return False

    table = ParquetTable(
        spark, str(tmp_path / "table"), "seen boolean, month int", ["month"]
    )
    columns = {"seen": file_exists_at_last_row("id"), "month": F.col("id") % 2}
    df = spark.range(0, n_rows, 1, 1).withColumns(columns)
    if appending:
        table.append_once(df, "more")
    else:
        table.replace(df)
    assert_rows_equal(
        table.read().groupBy("seen").count(), [(False, n_rows - 1), (True, 1)]
    )


def test_preferred_config_persists_across_overlapping_contexts_and_respects_session_config(
    spark,
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = preferring(spark, config_key, "3")
    first_context.__enter__()
    with preferring(spark, config_key, "3"), preferring(
        spark, "spark.sql.shuffle.partitions", "3"
    ):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "3"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get(config_key, None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sorting_by_second_only_produces_sorted_files(spark, lake, plan_of):
    events = make_events_df(
        spark, *(make_event(ts=n * 37 % 100 * 100 * HOUR_MS) for n in range(200))
    )
    records = make_songs_df(spark, song())
    for df in (
        build_date_dim(events),
        build_songplays(filter_plays(events), build_songs_dim(records)),
    ):
        last_sort = re.search(r"Sort \[(.*?)]", plan_of(df))[1]
        assert re.findall(r"(\w+)#", last_sort) == ["second"]

    StarSchemaBuild(lake).from_archive(records, events)
    for table, n_rows in [(lake.date_dim, 200), (lake.songplays, 400)]:
        files = map(pq.ParquetFile, Path(table.path).rglob("*.parquet"))
        times_per_file = [file.read()["start_time"].to_pylist() for file in files]
        assert sum(map(len, times_per_file)) == n_rows and all(
            times == sorted(times) for times in times_per_file
        )


def test_build_computes_per_second_play_counts_once(inputs, lake, at_each_write):
    input_files = at_each_write(
        lambda df: set(df.inputFiles()), "date_dim", "songplays"
    )
    StarSchemaBuild(lake).from_archive(inputs.song_records(), inputs.log_events())
    log_files = set(inputs.log_events().inputFiles())
    assert (
        input_files["date_dim"]
        and input_files["date_dim"] == input_files["songplays"] - log_files
    )
    assert_matches_reference_sql(lake.songplays.read(), songplays_fact, inputs.data_dir)


def test_plays_are_joined_to_songs_with_shuffled_hash_join(
    inputs, lake, at_each_write, plan_of
):
    plans = at_each_write(plan_of, "songplays")
    StarSchemaBuild(lake).from_archive(inputs.song_records(), inputs.log_events())
    assert re.findall(r"(\w+Join) .*song#", plans["songplays"]) == ["ShuffledHashJoin"]
    assert_matches_reference_sql(lake.songplays.read(), songplays_fact, inputs.data_dir)


def test_date_parts_are_computed_per_second_not_per_play(spark, plan_of):
    dates = build_date_dim(spark.range(3).toDF("ts"))
    per_play_plan, _, per_second_plan = plan_of(dates).partition("Generate")
    assert all(
        f in per_second_plan and f not in per_play_plan
        for f in ("timestampadd", "weekofyear")
    )
    assert_rows_equal(dates, [("1970-01-01 00:00:00", 0, 1, 1, 1, 1970, 5)] * 3)


def test_start_time_is_formatted_after_final_shuffle(inputs, plan_of):
    plan = plan_of(
        build_songplays(
            filter_plays(inputs.log_events()), build_songs_dim(inputs.song_records())
        )
    )
    post_shuffle_plan, _, pre_shuffle_plan = plan.partition("Exchange")
    assert (
        "timestampadd" in post_shuffle_plan and "timestampadd" not in pre_shuffle_plan
    )


def test_songs_only_build_prunes_artist_columns_and_skips_cache(
    inputs, lake, at_each_write, plan_of
):
    plans = at_each_write(plan_of, "songs_dim")
    StarSchemaBuild(lake, tables=["songs_dim"]).song_stage(inputs.song_records())
    assert not re.search("InMemoryTableScan|artist_name", plans["songs_dim"])
    assert plans["songs_dim"].count("Exchange hashpartitioning") == 1
    assert_matches_reference_sql(lake.songs_dim.read(), songs_dim, inputs.data_dir)
