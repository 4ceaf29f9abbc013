"""Parquet tables written incrementally, with each batch committed atomically across all tables.

    <store>/<table>/batch=<n>/         rows inserted or updated by batch n
    <store>/_commits/<n>               commit marker, written last; readers skip batches without it
    <store>/_folded/<table>/batch=<n>/ several batches up to n, compacted to speed up reads
    <store>/_buckets/<n>               the bucket count, fixed by the first batch

Batch 0 is the optional initial load; later batches are numbered consecutively from 1.
Upserts are merge-on-read: only changed rows are written, and the table's `merge` combines them.
A keyed table is bucketed by its key in every directory, so neither merges nor key lookups
shuffle stored rows. Committed files are immutable, so readers need no locks. A store supports one
writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from forecourt import files
from forecourt.operators.dedup import keep_latest
from forecourt.operators.skew import fits_broadcast
from forecourt.schemas import LONG, Field, build_schema
from forecourt.scratch import SizedTable, materialize, write_and_measure, scratch_scope
from forecourt.session import shuffle_partitions
from forecourt.sources.tables import empty_table, read_buckets, write_buckets

FOLD_EVERY = 16
# Lookups of up to this many keys use an IN filter on literals, which enables bucket pruning.
_SMALL_KEY_SET_LIMIT = 500

WRITTEN_IN = Field("written_in", LONG)
"""The number of the batch that wrote the row. Set automatically in tables with this column."""


@dataclass(frozen=True)
class Table:
    """The definition of a store table; append-only unless it has a `merge` function.

    `merge` reduces rows from multiple batches to the table's current state. It must be
    associative, and each batch must write rows that are already merged within the batch. If `key`
    is set, it must only combine rows with the same key.
    """

    name: str
    fields: Sequence[Field]
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: str | None = None
    later_wins: bool = False

    @classmethod
    def upserted(cls, name: str, fields: Sequence[Field], key: str) -> Table:
        """Define an upsert table, where a later batch replaces rows with the same `key`."""
        merge_latest = partial(keep_latest, keys=[key], version=[WRITTEN_IN.name])
        return cls(name, (*fields, WRITTEN_IN), merge_latest, key, later_wins=True)

    @classmethod
    def of_new_keys(cls, name: str, fields: Sequence[Field], key: str) -> Table:
        """Define an insert-only keyed table. Batches must only write keys not already in it."""
        return cls(name, fields, lambda rows: rows, key)

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)


def _compaction_span(batch_number: int) -> int:
    """Return how many batches this one compacts: 16 for every 16th, 256 for every 256th, etc."""
    span = 1
    while batch_number and batch_number % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span


class Store:
    """A set of `tables` under `path`. Reads see the batches committed at planning time."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[Table]):
        self.spark = spark
        self.path = path
        self.tables = tables
        self._last_seen = 0

    def holds(self, batch_number: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self.path}/_commits/{batch_number}")

    def last_batch(self) -> int:
        """Return the number of the last committed batch.

        Batch numbers are consecutive, so an exponential search avoids listing all commits.
        """
        # Use a local variable because a running stream and its readers share this object.
        latest = self._last_seen
        while self.holds(latest + 1):
            step = 1
            while self.holds(latest + 2 * step):
                step *= 2
            latest += step
        self._last_seen = latest
        return latest

    @contextmanager
    def batch(self, batch_number: int | None = None) -> Iterator[Batch]:
        """Open a batch for writing (the next one by default) and commit it if the block succeeds.

        Any data left by an interrupted attempt at the same batch is cleared first.
        """
        next_number = self.last_batch() + 1
        batch_number = next_number if batch_number is None else batch_number
        is_initial_load = batch_number == 0 and next_number == 1 and not self.holds(0)
        if batch_number != next_number and not is_initial_load:
            raise ValueError(
                f"batch {batch_number} cannot follow batch {next_number - 1} in {self.path}"
            )
        with scratch_scope(self.spark):
            batch = Batch(self, batch_number)
            for table in self.tables:
                if files.exists(self.spark, self._folder(table, batch_number)):
                    batch.write(table, empty_table(self.spark, table.schema))
            yield batch
            if _compaction_span(batch_number) > 1:
                self._fold(batch_number)
            files.touch(self.spark, f"{self.path}/_commits/{batch_number}")

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed data. The result is empty before its first batch."""
        if table.merge is None:
            return self._appended(table)
        return self._merged(table, self._live_folders(table))

    def scan(self, table: Table) -> DataFrame:
        """Read a merge-on-read table unmerged to avoid a shuffle. May include superseded rows."""
        return self._scan(table, self._live_folders(table))

    def lookup(self, table: Table, wanted: SizedTable) -> DataFrame:
        """Look up the keys in `wanted` in a keyed table, merging only the matching rows."""
        batch_dirs = self._live_folders(table)
        stored_df = self._scan(table, batch_dirs)
        keys_df = wanted.frame.select(table.key)
        if not fits_broadcast(wanted):
            matched_df = stored_df.join(keys_df.hint("shuffle_hash"), table.key, "semi")
        elif wanted.rows > _SMALL_KEY_SET_LIMIT:
            matched_df = stored_df.join(broadcast(keys_df), table.key, "semi")
        else:
            matched_df = stored_df.filter(
                col(table.key).isin([key for (key,) in keys_df.collect()])
            )
        matched_df = matched_df.select(*stored_df.columns)
        return table.merge(matched_df) if len(batch_dirs) > 1 else matched_df

    def superseded_folders(self) -> list[str]:
        """List directories replaced by compaction. New reads skip them, so they can be deleted."""
        batch_dirs = set()
        for table in self._merged_tables():
            for batch_number in range(1, self.last_batch() + 1):
                batch_dirs.add(self._folder(table, batch_number))
                batch_dirs.add(
                    self._folder(
                        table, batch_number, folded=_compaction_span(batch_number) > 1
                    )
                )
            batch_dirs.difference_update(self._live_folders(table))
        return self._existing(sorted(batch_dirs))

    @cached_property
    def _buckets(self) -> int:
        if not files.names(self.spark, f"{self.path}/_buckets"):
            files.touch(
                self.spark, f"{self.path}/_buckets/{shuffle_partitions(self.spark)}"
            )
        return int(files.names(self.spark, f"{self.path}/_buckets")[0])

    def _merged_tables(self) -> list[Table]:
        return [table for table in self.tables if table.merge is not None]

    def _folder(self, table: Table, batch_number: int, folded: bool = False) -> str:
        return f"{self.path}/{'_folded/' if folded else ''}{table.name}/batch={batch_number}"

    def _live_folders(self, table: Table, after: int = -1) -> list[str]:
        """List the fewest directories covering committed batches above `after`, newest first."""
        batch_dirs = []
        batch_number = self.last_batch()
        while batch_number > after:
            if batch_number > 0 or self.holds(0):
                batch_dirs.append(
                    self._folder(
                        table, batch_number, folded=_compaction_span(batch_number) > 1
                    )
                )
            batch_number -= _compaction_span(batch_number)
        return self._existing(batch_dirs)

    def _existing(self, batch_dirs: Sequence[str]) -> list[str]:
        return [
            batch_dir for batch_dir in batch_dirs if files.exists(self.spark, batch_dir)
        ]

    def _scan(self, table: Table, batch_dirs: Sequence[str]) -> DataFrame:
        if not batch_dirs:
            return empty_table(self.spark, table.schema)
        if table.key is None:
            return self.spark.read.schema(table.schema).parquet(*batch_dirs)
        relative_dirs = ",".join(
            batch_dir.removeprefix(f"{self.path}/") for batch_dir in batch_dirs
        )
        pattern = f"{self.path}/{{{relative_dirs}}}"
        return read_buckets(self.spark, pattern, table.schema, table.key, self._buckets)

    def _write(self, table: Table, batch_dir: str, rows: DataFrame) -> DataFrame:
        if table.key is None:
            return materialize(rows, path=batch_dir)
        write_buckets(rows, batch_dir, [table.key], self._buckets)
        return self._scan(table, [batch_dir])

    def _merged(self, table: Table, batch_dirs: Sequence[str]) -> DataFrame:
        if len(batch_dirs) < 2:
            return self._scan(table, batch_dirs)
        if not table.later_wins:
            return table.merge(self._scan(table, batch_dirs))
        # The oldest directory holds most of the rows; a hash anti join avoids sorting them.
        *delta_dirs, base_dir = batch_dirs
        changes_df = self._scan(table, delta_dirs)
        changed_keys_df = changes_df.select(table.key).hint("shuffle_hash")
        unchanged_df = self._scan(table, [base_dir]).join(
            changed_keys_df, table.key, "anti"
        )
        return (
            table.merge(changes_df) if len(delta_dirs) > 1 else changes_df
        ).unionByName(unchanged_df)

    def _including(self, table: Table, batch_number: int, after: int = -1) -> DataFrame:
        pending_dirs = self._existing([self._folder(table, batch_number)])
        return self._merged(table, pending_dirs + self._live_folders(table, after))

    def _appended(self, table: Table) -> DataFrame:
        table_path = f"{self.path}/{table.name}"
        if not files.exists(self.spark, table_path):
            return empty_table(self.spark, table.schema)
        is_committed = col("batch").between(
            0 if self.holds(0) else 1, self.last_batch()
        )
        rows = self.spark.read.schema(table.schema.add("batch", LONG)).parquet(
            table_path
        )
        return rows.filter(is_committed).drop("batch")

    def _fold(self, batch_number: int) -> None:
        for table in self._merged_tables():
            rows = self._including(
                table, batch_number, after=batch_number - _compaction_span(batch_number)
            )
            self._write(table, self._folder(table, batch_number, folded=True), rows)


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch that is open for writing."""

    store: Store
    number: int

    @property
    def is_first(self) -> bool:
        """Whether this is the first batch after the optional initial load."""
        return self.number == 1

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write `rows`, projected to the table's schema, to this batch; return the written rows."""
        return self._writer(table)(self._shaped(table, rows))

    def write_measured(self, table: Table, rows: DataFrame) -> SizedTable:
        """Like `write`, but also return the row count and size."""
        return write_and_measure(self._shaped(table, rows), self._writer(table))

    def read(self, table: Table) -> DataFrame:
        """Read a merge-on-read table, including this batch's uncommitted writes."""
        return self.store._including(table, self.number)

    def _writer(self, table: Table) -> Callable[[DataFrame], DataFrame]:
        return partial(self.store._write, table, self.store._folder(table, self.number))

    def _shaped(self, table: Table, rows: DataFrame) -> DataFrame:
        versioned_df = rows.withColumn(WRITTEN_IN.name, lit(self.number).cast("long"))
        return versioned_df.select(*table.schema.names)
