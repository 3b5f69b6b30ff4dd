"""The raw zone: an append-only copy of each source table, safe to retry.

Layout for a table ``t`` under the zone root::

    t/batch=<n>/...        rows of batch n in the raw (Avro) format
    t/_commits/<n>/        JSON records: batch, kind, rows, previous_mark, mark, location

Several batches may share one folder (``location``) when they are written in
one pass, as a catch-up does with its hourly windows; they are then committed
together, and their marks tell whose rows are whose. A streamed batch lies in a
folder named after its stream and micro-batch.

A batch becomes visible only once its commit record exists, so a half-written
delta is never read. The next batch number follows the last committed one; a
load that fails between writing data and committing is simply run again and
overwrites the same uncommitted batch folder, so nothing is duplicated or
lost. A ``snapshot`` batch replaces everything before it for readers; deltas
append. The mark in the newest commit record is the table's high-water mark.

Batches can be taken out again: those that a newer snapshot has replaced, to free their
storage, and those of a load that is undone. A further record says so, after which no
reader looks at them, and then their files are replaced by empty ones.

The zone also keeps a new-data flag as append-only records under
``_new_data/``: loads that add rows raise it, and it is cleared once the
derived zones and reports have been published from those rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promolake.functions.marks import format_mark
from promolake.schema import UPDATE_COLUMN
from promolake.sources.files import AVRO, AVRO_OPTIONS
from promolake.sources.records import read_records

COMMIT_DDL = (
    "batch BIGINT, kind STRING, rows BIGINT, previous_mark STRING, mark STRING, location STRING, load BIGINT"
)

# Kinds of batches that were taken out of a table. Their ``rows`` turn 0 once that is settled.
EXPIRED, UNDONE = "expired", "undone"


@dataclass(frozen=True)
class Commit:
    batch: int
    kind: str
    rows: int
    previous_mark: str | None
    mark: str | None
    location: str | None = None
    #: Number of the incremental load that the batch belongs to, the same in all tables.
    load: int | None = None

    @property
    def taken_out(self) -> bool:
        return self.kind in (EXPIRED, UNDONE)

    def folder_name(self) -> str:
        return self.location or f"batch={self.batch}"


def _records_frame(spark: SparkSession, commits: list[Commit]) -> DataFrame:
    """A DataFrame of commit records."""
    values = [(c.batch, c.kind, c.rows, c.previous_mark, c.mark, c.folder_name(), c.load) for c in commits]
    return spark.createDataFrame(values, COMMIT_DDL)


def _between_marks(batches: list[Commit]) -> Column:
    """The rows of consecutive batches in a folder that they share with others."""
    updated, mark = F.col(UPDATE_COLUMN), lambda text: F.lit(text).cast("timestamp_ntz")
    upto = updated <= mark(batches[-1].mark)
    return upto if batches[0].previous_mark is None else upto & (updated > mark(batches[0].previous_mark))


@dataclass
class RawZone:
    """One writer per table at a time is assumed; the commit log read for a table
    is remembered by this object and updated as it commits. ``fresh`` declares a
    zone folder this process has just created, so there is no log to read yet."""

    spark: SparkSession
    root: str
    file_format: str = AVRO
    fresh: bool = False
    _known: dict = field(default_factory=dict, repr=False)

    def folder(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def batch_path(self, table: str, batch: int) -> str:
        return f"{self.folder(table)}/batch={batch}"

    def _commit_root(self, table: str) -> str:
        return f"{self.folder(table)}/_commits"

    def commits(self, table: str) -> list[Commit]:
        """Committed batches of a table in order (one small record per batch), without
        those taken out again."""
        return [c for c in self._log(table) if not c.taken_out]

    def _log(self, table: str) -> list[Commit]:
        if table not in self._known:
            self._known[table] = [] if self.fresh else self._read_log(table)
        return list(self._known[table])

    def _read_log(self, table: str) -> list[Commit]:
        """The last record of every batch: its commit, that it was taken out, that this is settled."""
        rows = read_records(self.spark, self._commit_root(table), COMMIT_DDL)
        found = sorted((Commit(**r.asDict()) for r in rows), key=lambda c: (c.batch, c.taken_out, -c.rows))
        return list({c.batch: c for c in found}.values())

    def has_location(self, table: str, name: str) -> bool:
        """Whether a batch was ever committed under this folder name."""
        return any(c.location == name for c in self._log(table))

    def next_batch(self, table: str) -> int:
        """A number that no batch has had, not even one taken out."""
        log = self._log(table)
        return log[-1].batch + 1 if log else 0

    def next_load(self, tables) -> int:
        """A number for the next incremental load of these tables."""
        return max((c.load for t in tables for c in self._log(t) if c.load is not None), default=-1) + 1

    def mark(self, table: str) -> str | None:
        """The table's high-water mark as text, or None when nothing is committed."""
        done = self.commits(table)
        return done[-1].mark if done else None

    def has_commits(self, table: str) -> bool:
        return bool(self.commits(table))

    def stage(self, table: str, rows: DataFrame, batch: int, mark_column: str | None,
              location: str | None = None) -> tuple[int, str | None]:
        """Write one batch's rows (replacing an uncommitted attempt) and return the
        row count and newest mark observed while writing, without a second read."""
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column is not None:
            metrics.append(format_mark(F.max(mark_column)).alias("mark"))
        obs = Observation(f"raw_{table}_{batch}")
        path = f"{self.folder(table)}/{location}" if location else self.batch_path(table, batch)
        options = AVRO_OPTIONS if self.file_format == AVRO else {}
        rows.observe(obs, *metrics).write.mode("overwrite").format(self.file_format).options(**options).save(path)
        seen = obs.get
        return int(seen["rows"]), seen.get("mark")

    def commit(self, table: str, commits: list[Commit]) -> None:
        """Make batches visible by writing their commit records in one small file."""
        if not commits:
            return
        self._record(table, commits, f"{commits[0].batch:012d}")

    def _record(self, table: str, commits: list[Commit], name: str) -> None:
        records = _records_frame(self.spark, commits)
        records.coalesce(1).write.mode("overwrite").json(f"{self._commit_root(table)}/{name}")
        known = {c.batch: c for c in [*self._log(table), *commits]}
        self._known[table] = [known[batch] for batch in sorted(known)]

    def unsettled(self, table: str, kind: str) -> list[Commit]:
        """Batches taken out as ``kind`` by a run that may have stopped before it was through."""
        return [c for c in self._log(table) if c.kind == kind and c.rows > 0]

    def take_out(self, table: str, batches: list[Commit], kind: str) -> None:
        """Hide batches from readers, then replace their files by empty ones.

        Can be run again after it stopped anywhere. ``settle`` ends the matter.
        """
        if not batches:
            return
        self._record(table, [replace(c, kind=kind) for c in batches], f"{batches[0].batch:012d}-{kind}")
        in_use = {c.folder_name() for c in self.commits(table)}
        for name in sorted({c.folder_name() for c in batches} - in_use):
            path = f"{self.folder(table)}/{name}"
            schema = self.spark.read.format(self.file_format).load(path).schema
            self.spark.createDataFrame([], schema).write.mode("overwrite").format(self.file_format).save(path)

    def settle(self, table: str, kind: str) -> None:
        """Record that nothing is left to do for the batches taken out as ``kind``."""
        if open_batches := self.unsettled(table, kind):
            name = f"{open_batches[0].batch:012d}-{kind}-settled"
            self._record(table, [replace(c, rows=0) for c in open_batches], name)

    def expire(self, table: str) -> int:
        """Free the storage of all batches that the newest snapshot has replaced; returns their rows.

        Readers never use them: they start at the newest snapshot. One that opened the table
        before that snapshot was committed should have ended.
        """
        start = self.latest_snapshot(table) or 0
        old = [c for c in self.commits(table) if c.batch < start]
        self.take_out(table, sorted(old + self.unsettled(table, EXPIRED), key=lambda c: c.batch), EXPIRED)
        removed = sum(c.rows for c in self.unsettled(table, EXPIRED))
        self.settle(table, EXPIRED)
        return removed

    def write_batch(self, table: str, rows: DataFrame, kind: str, mark_column: str | None = None,
                    previous_mark: str | None = None, commit_empty: bool = False,
                    mark: str | None = None) -> Commit:
        """Stage and commit one batch. An empty delta is not committed unless asked.

        ``mark`` overrides the observed mark, for a snapshot taken up to a known mark.
        """
        batch = self.next_batch(table)
        count, seen_mark = self.stage(table, rows, batch, mark_column)
        if count == 0 and mark_column is not None:
            seen_mark = previous_mark if kind == "delta" else None
        record = Commit(batch, kind, count, previous_mark, mark if mark is not None else seen_mark)
        if count > 0 or commit_empty or kind == "snapshot":
            self.commit(table, [record])
        return record

    def visible_batches(self, table: str) -> list[Commit]:
        """Committed batches readers see: the latest snapshot and the deltas after it."""
        done = self.commits(table)
        snapshots = [c.batch for c in done if c.kind == "snapshot"]
        start = snapshots[-1] if snapshots else 0
        return [c for c in done if c.batch >= start]

    def read(self, table: str, after: int | None = None, through: int | None = None) -> DataFrame:
        """The table as loaded: latest snapshot plus every committed delta after it.

        ``after`` and ``through`` narrow the read to the visible batches numbered
        above ``after`` and up to ``through``.
        """
        chosen: dict[str, list[Commit]] = {}
        for c in self.visible_batches(table):
            if (after is None or c.batch > after) and (through is None or c.batch <= through):
                chosen.setdefault(c.folder_name(), []).append(c)
        load = lambda *names: self.spark.read.format(self.file_format).load([f"{self.folder(table)}/{n}" for n in names])
        if not chosen:
            log = self._log(table)
            if log and not self.commits(table):
                # All loads were undone: an empty table of the same columns is left.
                return load(log[-1].folder_name())
            raise FileNotFoundError(f"raw zone has no committed batch for {table} in that range")
        sharing = Counter(c.folder_name() for c in self.commits(table))
        partly = [name for name, batches in chosen.items() if len(batches) < sharing[name]]
        parts = [load(name).where(_between_marks(chosen[name])) for name in partly]
        if whole := sorted(chosen.keys() - partly):
            parts.append(load(*whole))
        return reduce(DataFrame.unionByName, parts)

    def compact(self, table: str) -> Commit | None:
        """Rewrite the visible batches of a table as one new snapshot batch carrying
        the same rows and mark, so readers open one folder instead of one per load.

        Earlier folders are left in place; readers stop using them. Returns the new
        batch, or None when the table already reads from a single folder.
        """
        visible = self.visible_batches(table)
        if len({c.folder_name() for c in visible}) <= 1:
            return None
        return self.write_batch(table, self.read(table), kind="snapshot", mark=visible[-1].mark)

    def latest_snapshot(self, table: str) -> int | None:
        """Number of the newest committed snapshot batch, if any."""
        snapshots = [c.batch for c in self.commits(table) if c.kind == "snapshot"]
        return snapshots[-1] if snapshots else None

    # --- the new-data flag: raised by loads that add rows, cleared once published ---

    def _flag_root(self) -> str:
        return f"{self.root.rstrip('/')}/_new_data"

    def _flag_records(self) -> list:
        if self.fresh and "_flag" not in self._known:
            return []
        rows = read_records(self.spark, self._flag_root(), "seq BIGINT, raised BOOLEAN")
        return sorted((r["seq"], r["raised"]) for r in rows)

    def new_data_flag(self) -> bool:
        """True when a load added rows that have not been published since."""
        records = self._flag_records()
        return bool(records and records[-1][1])

    def set_new_data_flag(self, raised: bool) -> None:
        """Raise or clear the flag by appending a record; earlier records stay."""
        records = self._flag_records()
        seq = records[-1][0] + 1 if records else 0
        record = self.spark.range(1).select(
            F.lit(seq).cast("bigint").alias("seq"), F.lit(raised).alias("raised")
        )
        record.coalesce(1).write.mode("overwrite").json(f"{self._flag_root()}/{seq:012d}")
        self._known["_flag"] = True

    def state(self, tables) -> dict[str, int]:
        """Last committed batch per table: what a rebuild would read."""
        out = {}
        for t in tables:
            done = self.commits(t)
            out[t] = done[-1].batch if done else -1
        return out
