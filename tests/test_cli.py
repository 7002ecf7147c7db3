"""End-to-end CLI tests, from input files to stored results, using synthetic trips and stations."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import (
    make_station_change,
    line,
    with_row_ids,
    station,
    trip,
    write_dataset,
    write_files,
)
from tripweave.cli import main
from tripweave.cli.arguments import build_parser
from tripweave.sources.topics import FolderTopic

TRIPS = [trip(1), trip(2, member=0), trip(99)]
STATIONS = [station(1), station(2)]
OUTPUT_ARGS = "--enriched {0}/enriched --registry {0}/data/schema_versions.parquet --job-folder {0}/job"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces {0} with a directory containing trip files, station files and a dataset."""
    write_files(tmp_path / "files", {"2024-10.csv": ["header", *map(line, TRIPS)]})
    write_files(tmp_path / "stations", {"a.csv": list(map(line, STATIONS))})
    updates = [make_station_change(7, station(2, "renamed"))]
    write_dataset(
        tmp_path / "data",
        trips=with_row_ids(TRIPS),
        stations=with_row_ids(STATIONS),
        station_updates=updates,
    )
    return lambda command: main(shlex.split(command.format(tmp_path)))


@pytest.fixture
def values_in(spark, tmp_path):
    return (
        lambda topic_name: FolderTopic(str(tmp_path / topic_name), topic_name)
        .read(spark)
        .selectExpr("string(msg_value)")
    )


@pytest.fixture
def stored(tmp_path):
    return lambda *columns: collect_rows(
        pq.read_table(tmp_path / "out", columns=list(columns))
    )


def test_files_are_published_enriched_and_replayed(run, values_in, capsys):
    run("publish --files {0}/files --topic {0}/trip")
    run(
        "enrich --topic {0}/trip --stations {0}/stations --every 0.1 --stop-after 0.5 "
        + OUTPUT_ARGS
    )
    expected_lines = [(line(*pair),) for pair in zip(TRIPS[:2], STATIONS, strict=True)]
    assert_same_rows(values_in("enriched"), expected_lines)
    assert expected_lines[0][0] in capsys.readouterr().out

    run("enrich --topic {0}/trip --stations {0}/stations --replay " + OUTPUT_ARGS)
    assert_same_rows(values_in("enriched"), expected_lines * 2)


def test_republish_sends_only_missing_lines(run, values_in):
    run("sample --files {0}/files --topic {0}/trip --out {0}/sample --size 1")
    for _ in range(2):
        run("republish --files {0}/files --topic {0}/trip")
    assert_same_rows(values_in("trip"), [(line(fields),) for fields in TRIPS])


def test_chain_prints_decoded_records(run, capsys):
    run(
        "chain --files {0}/files --topic {0}/trip --stations {0}/stations --version 2 "
        + OUTPUT_ARGS
    )
    stdout = capsys.readouterr().out
    assert "Dock 2" in stdout
    assert "classic" in stdout


def test_follow_consumes_published_sample(run, stored):
    run("sample --files {0}/files --topic {0}/trip --out {0}/sample --size 1")
    run(
        "follow balance --topic {0}/trip --stations {0}/stations --job-folder {0}/job --out {0}/out"
    )
    assert_same_rows(stored("station_code", "net_bikes"), [(1, -1), (2, 1)])


def test_feed_logs_each_published_batch(run, stored):
    run(
        "feed --files {0}/files --stations {0}/stations --batch-size 2 --job-folder {0}/job --out {0}/out"
    )
    batch_log = stored(
        "batch_no",
        "first_offset",
        "last_offset",
        "n_records",
        "n_unmatched",
        "n_published",
    )
    assert_same_rows(batch_log, [(0, 0, 1, 2, 0, 2), (1, 2, 2, 1, 1, 0)])


def test_compacts_streaming_output_table(run, stored):
    run("publish --files {0}/files --topic {0}/trip --partitions 2")
    run(
        "enrich --topic {0}/trip --stations {0}/stations --format table --batch-seconds 10 "
        + OUTPUT_ARGS
    )
    run("compact --enriched {0}/enriched --table {0}/table")
    run("export compact --table {0}/table --out {0}/out")
    assert_same_rows(stored("name"), [("Dock 1",), ("Dock 2",)])


def test_saved_model_scores_topic_records(run, stored):
    run("publish --files {0}/files --topic {0}/trip")
    run(
        "train membership --trips {0}/data/trips.parquet --stations {0}/stations --model {0}/model"
    )
    run(
        "follow membership --topic {0}/trip --stations {0}/stations --model {0}/model --job-folder {0}/j --out {0}/out"
    )
    assert_same_rows(stored("msg_offset", "is_member"), [(0, 1), (1, 0), (2, 1)])


@pytest.mark.parametrize(
    ("command", "column", "values"),
    [
        (
            "backfill --files {0}/files --stations {0}/stations --days 2024-10-15",
            "name",
            ["Dock 1", "Dock 2"],
        ),
        ("merge-files --files {0}/files", "start_station_code", [1, 2, 99]),
        (
            "refresh --trips {0}/data/trips.parquet --stations {0}/stations",
            "name",
            ["Dock 1", "Dock 2", None],
        ),
        (
            "merge-stations --updates {0}/data/station_updates.parquet",
            "name",
            ["renamed"],
        ),
    ],
)
def test_exports_stored_table(run, stored, command, column, values):
    run(command + " --table {0}/table")
    run("export --table {0}/table --out {0}/out " + command.split()[0])
    assert_same_rows(stored(column), [(value,) for value in values])


def test_report_runs_on_dataset(run, stored):
    run("report unknown_station_codes --data {0}/data --out {0}/out")
    assert stored("station_code", "n_trips") == [(99, 1)]


def test_job_reports_missing_required_argument(run):
    with pytest.raises(SystemExit, match="--stations"):
        run("follow hourly --topic {0}/trip --job-folder {0}/job")


def test_streaming_job_requires_job_folder(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["follow", "archive", "--topic", "trip"])
    assert "--job-folder" in capsys.readouterr().err
