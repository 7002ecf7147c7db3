import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import write_files
from tripweave.plans.publish import publish_files, publish_sample, with_batch_no
from tripweave.sources.tables import BatchTable
from tripweave.sources.text_files import read_lines
from tripweave.sources.topics import FolderTopic, decode_records, header


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"), "trip")


def published(spark, topic):
    return decode_records(topic.read(spark)).select(
        "msg_offset", header("batch_no", "int"), "msg_key", "msg_value"
    )


def test_publishes_lines_in_order_and_appends_on_later_runs(spark, tmp_path, topic):
    audit_table = BatchTable(spark, str(tmp_path / "audit"))
    first_dir = write_files(
        tmp_path / "first",
        {"b.csv": ["header", '"x,y",z'], "a.csv": ["header", " k,v", "", "bare"]},
    )
    publish_files(spark, first_dir, topic, audit_table, batch_size=3)
    publish_files(
        spark,
        write_files(tmp_path / "second", {"c.csv": [",v"]}),
        topic,
        audit_table,
        skip_header=False,
    )

    expected = [
        (0, 0, " k", " k,v"),
        (1, 0, "", ""),
        (2, 0, "bare", "bare"),
        (3, 1, '"x', '"x,y",z'),
        (4, 0, "", ",v"),
    ]
    assert_same_rows(published(spark, topic), expected)
    assert_same_rows(
        audit_table.read(),
        [(key, value, "trip", None) for _, _, key, value in expected],
    )


def test_sample_takes_first_lines_of_each_file_in_latest_month(spark, tmp_path, topic):
    files = {
        "2024-10.csv": ["h", "old"],
        "2024-11a.csv": ["h", "1", "2", "3", "4"],
        "2024-11b.csv": ["h", "5"],
    }
    lines_df = read_lines(
        spark, write_files(tmp_path / "files", {**files, "2024-11c.csv": ["h"]})
    )
    publish_sample(lines_df, str(tmp_path / "sample"), topic, size=3, batch_size=2)

    assert_same_rows(
        published(spark, topic).drop("msg_key"),
        [(0, 0, "1"), (1, 0, "2"), (2, 1, "3"), (3, 0, "5")],
    )
    sample_df = read_lines(spark, str(tmp_path / "sample"))
    assert_same_rows(
        sample_df.select("pos", "line_text"), enumerate(["1", "2", "3", "5"])
    )


def test_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least one"):
        with_batch_no(spark.range(1).toDF("pos"), 0)


def test_publishes_sample_one_batch_at_a_time(spark, tmp_path, topic):
    lines_df = read_lines(
        spark, write_files(tmp_path / "files", {"2024-11.csv": ["h", *"abcde"]})
    )
    publish_sample(lines_df, str(tmp_path / "sample"), topic, batch_size=2, pause_sec=0)
    published_df = decode_records(spark.read.parquet(topic.path)).selectExpr(
        "int(left(batch, 8))", "msg_offset", "msg_value"
    )
    assert_same_rows(
        published_df,
        [(1 + offset // 2, offset, text) for offset, text in enumerate("abcde")],
    )


def test_partitions_by_key_and_preserves_order_across_runs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), "trip", partitions=3)
    for first_pos in (0, 60):
        lines = [
            "header",
            *(f"{pos % 25},{pos}" for pos in range(first_pos, first_pos + 60)),
        ]
        publish_files(
            spark,
            write_files(tmp_path / str(first_pos), {"a.csv": lines}),
            topic,
            first_pos=first_pos,
        )
    records = sorted(
        collect_rows(
            topic.read(spark).select(
                header("pos", "int"), "msg_key", "msg_partition", "msg_offset"
            )
        )
    )
    assert [pos for pos, *_ in records] == list(range(120))
    assert len({(key, partition) for _, key, partition, _ in records}) == 25
    for partition_id in range(3):
        offsets = [
            offset for _, _, partition, offset in records if partition == partition_id
        ]
        assert offsets == list(range(max(offsets) + 1))
