import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.made_up import BOM, make_df, write_files
from tripweave.sources.text_files import list_files, read_lines, write_lines


def numbered_lines(files, skipped=0):
    lines = [
        (name, line_no, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], 1)
        if line_no > skipped
    ]
    return [
        (name, line_no, pos, text) for pos, (name, line_no, text) in enumerate(lines)
    ]


def test_numbers_lines_in_order_across_splits_without_shuffle(
    spark, configure, tmp_path
):
    files = {
        "b.csv": [f"line {n}" * (n % 5) for n in range(600)],
        "a b+%.csv": ["x", "", "y"],
        "B.csv": ["only"],
    }
    input_dir = write_files(tmp_path, files)
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    lines_df = read_lines(spark, input_dir)
    assert lines_df.rdd.getNumPartitions() > 10
    assert "hashpartitioning" not in get_physical_plan(lines_df)
    assert_same_rows(lines_df, numbered_lines(files))
    assert_same_rows(
        read_lines(spark, input_dir, skip_header=True), numbered_lines(files, skipped=1)
    )


def test_line_numbering_raises_if_file_splits_change(spark, configure, tmp_path):
    lines_df = read_lines(spark, write_files(tmp_path, {"a.csv": ["line"] * 600}))
    configure({"spark.sql.files.maxPartitionBytes": 700})
    with pytest.raises(SparkRuntimeException, match="splits of a file changed"):
        lines_df.count()


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\r\n  \r\ntwo"))
    assert_same_rows(
        read_lines(spark, str(tmp_path), skip_blank=True),
        numbered_lines({"a.csv.gz": ["one", "two"]}),
    )


def test_reads_selected_files_or_single_file_path(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": ["x"], "b.csv": ["y"]})
    assert sorted(collect_rows(list_files(spark, input_dir))) == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert collect_rows(read_lines(spark, input_dir, names=["b.csv"])) == [
        ("b.csv", 1, 0, "y")
    ]
    assert collect_rows(read_lines(spark, f"{input_dir}/b.csv")) == [
        ("b.csv", 1, 0, "y")
    ]


def test_written_lines_round_trip_exactly(spark, tmp_path):
    files = {
        "_a=1 %41+.csv": [BOM + "header", "", " 駅\t\0", BOM + "last"],
        ".hidden": [""],
        "007": ["x", "y"],
    }
    line_numbers = [-(2**62), -1, 0, 2**40]
    lines = [
        (name, line_numbers[i], text)
        for name in files
        for i, text in enumerate(files[name])
    ]
    write_lines(make_df(spark, "trip_lines", lines[::-1]), str(tmp_path / "files"))
    assert_same_rows(read_lines(spark, str(tmp_path / "files")), numbered_lines(files))
