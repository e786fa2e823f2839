"""Reading raw JSON. The broken and mistyped records here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from playlake.sources.delivery import FolderDelivery
from playlake.sources.inference import infer_fields
from playlake.sources.inputs import Inputs
from playlake.sources.records import parse_records, read_logs, read_songs
from playlake.sources.schemas import FLAT_LOG_PATTERN, NESTED_LOG_PATTERN, SONG_COLUMNS
from tests.compare import assert_rows_equal
from tests.datasets import make_event, log_line, song, write_files


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "text string")


def test_reads_only_files_matching_pattern(spark, tmp_path):
    matched_paths = ["song_data/A/B/C/one.json", "song_data/A/B/é +%41/two words.json"]
    unmatched_paths = [
        "song_data/A/B/high.json",
        "song_data/A/B/C/D/low.json",
        "song_data/A/B/C/x.json.bak",
    ]
    files = {
        path: json.dumps(song(title=path)) for path in matched_paths + unmatched_paths
    }
    delivery = FolderDelivery(spark, write_files(tmp_path / "raw data", files))
    assert_rows_equal(
        read_songs(delivery).select("path", "title"), zip(matched_paths, matched_paths)
    )


def test_files_not_matching_pattern_are_never_opened(spark, tmp_path):
    files = {
        "log_data/a.json": log_line(make_event()),
        "log_data/b.gz": "this is no gzip stream",
    }
    delivery = FolderDelivery(spark, write_files(tmp_path, files))
    assert read_logs(delivery, FLAT_LOG_PATTERN).count() == 1


def test_log_patterns_select_directory_layout(spark, tmp_path):
    files = {
        "log_data/2020/11/a.json": log_line(make_event(page="nested")) + "\n\n  \n",
        "log_data/b.json": log_line(make_event(page="flat")),
    }
    delivery = FolderDelivery(spark, write_files(tmp_path, files))

    def read_pages(*patterns):
        return sorted(row.page for row in read_logs(delivery, *patterns).collect())

    assert read_pages() == ["nested"]
    assert read_pages(FLAT_LOG_PATTERN) == ["flat"]
    assert read_pages(NESTED_LOG_PATTERN, FLAT_LOG_PATTERN) == ["flat", "nested"]


def test_raises_when_pattern_matches_no_files(spark, tmp_path):
    delivery = FolderDelivery(
        spark, write_files(tmp_path, {"log_data/flat.json": "{}"})
    )
    with pytest.raises(FileNotFoundError, match="log_data"):
        read_logs(delivery, NESTED_LOG_PATTERN)


def test_folder_and_packed_deliveries_return_same_records(
    spark, awkward_data, tmp_path
):
    packed = Inputs(spark, awkward_data).song_delivery()
    files = dict(packed.all_files("song_data").collect())
    unpacked = FolderDelivery(spark, write_files(tmp_path, files))
    columns = ["path", "malformed", *SONG_COLUMNS]
    assert_rows_equal(
        read_songs(unpacked).select(columns),
        read_songs(packed).select(columns).collect(),
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"ts": 5, "userId": "7"}': (False, 5, "7"),
        '{ "userId":7 , "extra": [1], "ts":5 }': (False, 5, "7"),
        '{"ts": "5", "userId": "\\u00e9"}': (False, None, "é"),
        '{"ts": [5], "userId": ""}': (False, None, ""),
        '{"ts": 99999999999999999999, "userId": "7"}': (False, None, "7"),
        '{"TS": 5, "userid": "7"}': (False, None, None),
        "{}": (False, None, None),
    }
    malformed = [
        '{"ts": 5, "userId": "7',
        '{"ts": 5} more',
        '{"ts": 5},{}',
        '{"ts": 5},{}] more',
    ]
    malformed.append('{"ts": 5},{"_end_of_text":true}] more')
    expected |= dict.fromkeys(
        [*malformed, '[{"ts": 5}]', "5", "null"], (True, None, None)
    )
    records = parse_records(
        make_lines_df(spark, expected), {"ts": "bigint", "userId": "string"}
    )
    assert {text: tuple(values) for text, *values in records.collect()} == expected


def test_inferred_type_widening_matches_spark_json_reader(spark, tmp_path):
    lines = [
        '{"whole": 1, "mixed": 1, "drift": 1, "never": null, "flag": true, "list": [1]}',
        '{"whole": -2, "mixed": 1.0, "drift": "one", "inner": {"a": 1}, "Late": 1e3}',
        '{"cut": "of',
        " ",
    ]
    spark_dtypes = spark.read.json(
        write_files(tmp_path, {"lines.json": "\n".join(lines)})
    ).dtypes
    expected = [(name, dtype.partition("<")[0]) for name, dtype in spark_dtypes]
    assert_rows_equal(infer_fields(make_lines_df(spark, lines)), expected)


def test_integer_overflowing_bigint_is_inferred_as_double(spark):
    lines_df = spark.range(1).select(F.lit('{"n": 9223372036854775808}').alias("text"))
    assert_rows_equal(infer_fields(lines_df), [("n", "double")])


def test_inference_handles_duplicate_keys_and_json_like_strings(spark):
    lines = [
        '{"a":{"x":1,"x":2},"b":1,"b":2}',
        r'{"c\"":"{\\","d":"12","e":"%s"}' % ("\\n" * 9999),
    ]
    expected = [
        ("a", "struct"),
        ("b", "bigint"),
        *((name, "string") for name in ('c"', "d", "e")),
    ]
    assert_rows_equal(infer_fields(make_lines_df(spark, lines)), expected)
