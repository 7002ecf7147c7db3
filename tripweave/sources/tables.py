"""Parquet sinks that support appends, upserts and idempotent retries.

Each batch is staged in a hidden folder and committed by a rename, so readers never see a partial batch.
Files are never overwritten or deleted; replaced data is retained under a hidden name. A table supports one
writer at a time and requires a file system with atomic renames, such as HDFS.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StructType

from tripweave.operators.rows import ValidationSplit, first_per_key, empty_dataframe
from tripweave.sources import filesystem

_BATCH_FOLDER_PATTERN = re.compile(r"(?:batch=|_withdrawn-)([0-9]+)_(.+)")
# A batch labelled with this prefix and a number supersedes the earlier batches from that number on.
_REPLACES_PREFIX = "replaces-from-"


def stream_table(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Read a growing Parquet table as a stream, starting from its oldest file."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    # By default the file source ignores files over a week older than the newest it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a new table and read it back. Fails if the folder already exists."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_split(
    df: DataFrame, is_valid: Column, folder: str, names: tuple[str, str]
) -> ValidationSplit:
    """Write valid and invalid rows in one pass to two new tables at `<folder>/outcome=<name>`."""
    labelled_df = df.withColumn("outcome", when(is_valid, names[0]).otherwise(names[1]))
    labelled_df.write.partitionBy("outcome").parquet(folder)
    stored_df = df.sparkSession.read.schema(labelled_df.schema).parquet(folder)
    return ValidationSplit(
        *(stored_df.where(col("outcome") == name).drop("outcome") for name in names)
    )


def generate_batch_label() -> str:
    """Generate a unique batch label."""
    return uuid.uuid4().hex


class Batch(NamedTuple):
    """A committed write to a table. Batches are numbered from 1 in commit order."""

    number: int
    label: str
    path: str


class BatchTable:
    """A table stored as a log of labelled batches. Appends are idempotent per label."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[Batch]:
        """Return all batches, oldest first."""
        return self._listing()[0]

    def next_number(self) -> int:
        """Return the next batch number. Numbers of withdrawn batches are not reused."""
        return self._listing()[1]

    def batches_before(self, label: str) -> list[Batch]:
        """Return the batches committed before `label`, so that a retry starts from the same state."""
        return list(takewhile(lambda batch: batch.label != label, self.batches()))

    def live_batches(self) -> list[Batch]:
        """Return the batches that have not been superseded. Superseded files are never read again."""
        live = []
        for batch in self.batches():
            if batch.label.startswith(_REPLACES_PREFIX):
                first_replaced = int(batch.label.removeprefix(_REPLACES_PREFIX))
                live = [earlier for earlier in live if earlier.number < first_replaced]
            live.append(batch)
        return live

    def has(self, label: str) -> bool:
        """Return whether a batch with this label exists."""
        return any(batch.label == label for batch in self.batches())

    @contextmanager
    def new_batch(self, label: str, batch_number: int | None = None) -> Iterator[str]:
        """Yield a staging path and commit it as a batch if the block succeeds."""
        staging_path = f"{self.path}/_pending-{generate_batch_label()}"
        yield staging_path
        filesystem.rename(
            self.spark,
            staging_path,
            f"{self.path}/batch={batch_number or self.next_number():08d}_{label}",
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` unless a batch with this label already exists."""
        batches, batch_number = self._listing()
        if all(batch.label != label for batch in batches):
            with self.new_batch(
                label or generate_batch_label(), batch_number
            ) as staging_path:
                df.write.parquet(staging_path)

    def withdraw(self, label: str) -> None:
        """Soft-delete the batch with this label, if any, hiding it from all readers."""
        for batch in self.batches():
            if batch.label == label:
                filesystem.rename(
                    self.spark,
                    batch.path,
                    f"{self.path}/_withdrawn-{batch.number:08d}_{label}",
                )

    def append_any(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` only if it has rows. Intended for outputs that are usually empty."""
        if not df.isEmpty():
            self.append(df, label)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [
            batch.path for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema or StructType())
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch with this label, or return an empty DataFrame if it does not exist."""
        return self.read([batch for batch in self.batches() if batch.label == label])

    def _listing(self) -> tuple[list[Batch], int]:
        matches = list(
            filter(
                None,
                map(
                    _BATCH_FOLDER_PATTERN.fullmatch,
                    filesystem.list_names(self.spark, self.path),
                ),
            )
        )
        visible = (match for match in matches if not match[0].startswith("_"))
        batches = sorted(
            Batch(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in visible
        )
        return batches, max((int(match[1]) for match in matches), default=0) + 1


class KeyedTable:
    """A merge-on-read table. An upsert writes only its own rows, and reads return the latest row per key.

    Beyond `max_batches`, recent upserts are compacted into one batch to keep reads cheap. An older batch is
    included only once the later ones add up to its size, so small upserts never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_batches: int = 16,
    ) -> None:
        self.log = BatchTable(spark, path, schema)
        self._keys = list(keys)
        self._max_batches = max_batches

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df`, which must have unique keys. A label that was already applied is skipped."""
        self.log.append(df, label)
        if len(batches := self.log.live_batches()) > self._max_batches:
            self._merge_recent(batches)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest_rows(self.log.live_batches())

    def _merge_recent(self, batches: list[Batch]) -> None:
        sizes = [
            filesystem.get_folder_size_bytes(self.log.spark, batch.path)
            for batch in batches
        ]
        start = 0
        while start < len(batches) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        with self.log.new_batch(
            f"{_REPLACES_PREFIX}{batches[start].number}"
        ) as staging_path:
            self._latest_rows(batches[start:]).write.parquet(staging_path)

    def _latest_rows(self, batches: list[Batch]) -> DataFrame:
        """Keep the latest row per key. The oldest batch is usually the largest, so it is only anti-joined."""
        base = self.log.read(batches[:1])
        upserts = batches[1:]
        if not upserts:
            return base
        updates = self.log.read(upserts)
        unchanged = base.join(
            updates, [base[key].eqNullSafe(updates[key]) for key in self._keys], "anti"
        )
        if len(upserts) > 1:
            batch_dfs = (
                self.log.read([batch]).withColumn("_batch", lit(batch.number))
                for batch in upserts
            )
            updates = first_per_key(
                reduce(DataFrame.union, batch_dfs), self._keys, [desc("_batch")]
            ).drop("_batch")
        return unchanged.unionByName(updates)


class PartitionedTable:
    """A plain Parquet table partitioned by a date or integer `partition_col`, then by the `also_by` columns.

    Jobs can read, append to or overwrite individual partitions without listing or opening the rest. Each write
    is a numbered `batch` subpartition. A write is fully staged before its partitions are moved into place, so
    an interrupted move is completed on the next access to the table. Writes are idempotent per label.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        also_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._column = partition_col
        self._also_by = list(also_by)
        self._log = BatchTable(spark, f"{path}/_log")

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.has(label)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [batch.label for batch in self._finished_writes()]

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to their partitions."""
        self._write(self._balanced(df), label, replaced=())

    def replace(
        self,
        df: DataFrame,
        values: Collection | None = None,
        label: str | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite the whole table, or only the partitions for `values`; those with no new rows become empty.

        Setting `rows_per_file` skips the rebalance, and each task writes files of at most that many rows.
        """
        self._finished_writes()
        if values is not None:
            # Compare as strings, because PySpark cannot pass a date before the year 1000 to the JVM.
            df = df.where(col(self._column).cast("string").isin(list(map(str, values))))
        replaced = (
            self._partitions(self.path) if values is None else self._names(values)
        )
        self._write(
            df if rows_per_file else self._balanced(df), label, replaced, rows_per_file
        )

    def read(
        self, values: Collection | None = None, before: str | None = None
    ) -> DataFrame:
        """Read all partitions, or those for `values`. `before` excludes rows appended by that label and later ones."""
        commits = self._finished_writes()
        partitions = self._partitions(self.path)
        if values is not None:
            partitions &= self._names(values)
        cutoff_batch = next(
            (commit.number for commit in commits if commit.label == before), None
        )
        if not partitions or cutoff_batch == 1:
            return empty_dataframe(self.spark, self._schema)
        reader = self.spark.read.schema(f"{self._schema}, batch int").option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{name}" for name in sorted(partitions)))
        filtered_df = (
            df if cutoff_batch is None else df.where(col("batch") < cutoff_batch)
        )
        return filtered_df.select(*StructType.fromDDL(self._schema).names)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that a small partition gets one file and a large one is split across tasks."""
        return df.hint("rebalance", self._column, *self._also_by)

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        replaced: Collection[str],
        rows_per_file: int = 0,
    ) -> None:
        if all(commit.label != label for commit in self._finished_writes()):
            with self._log.new_batch(label or generate_batch_label()) as staging_path:
                writer = df.write.partitionBy(self._column, *self._also_by)
                writer.option("maxRecordsPerFile", rows_per_file).parquet(
                    f"{staging_path}/new"
                )
                for name in replaced:
                    filesystem.make_folder(self.spark, f"{staging_path}/due/{name}")
            self._finished_writes()

    def _finished_writes(self) -> list[Batch]:
        """Complete any pending partition moves of the latest commit, then return all commits."""
        commits = self._log.batches()
        for commit in commits[-1:]:
            if to_replace := self._partitions(f"{commit.path}/due"):
                for name in to_replace & self._partitions(self.path):
                    filesystem.rename(
                        self.spark,
                        f"{self.path}/{name}",
                        f"{commit.path}/due/{name}/rows",
                    )
                filesystem.rename(
                    self.spark, f"{commit.path}/due", f"{commit.path}/replaced"
                )
            for name in self._partitions(f"{commit.path}/new"):
                filesystem.make_folder(self.spark, f"{self.path}/{name}")
                filesystem.rename(
                    self.spark,
                    f"{commit.path}/new/{name}",
                    f"{self.path}/{name}/batch={commit.number}",
                )
        return commits

    def _names(self, values: Collection) -> set[str]:
        return {f"{self._column}={value}" for value in values}

    def _partitions(self, folder: str) -> set[str]:
        return {
            name
            for name in filesystem.list_names(self.spark, folder)
            if name.startswith(f"{self._column}=")
        }
