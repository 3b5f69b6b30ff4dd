"""Loading source tables into the raw zone: full snapshots, incremental deltas
behind high-water marks, change detection, catch-up after an outage, undoing a load and
repairing what loads have missed.

Each table is read from its source once per load. Row counts and new marks
are observed while the batch is written, so they describe exactly the rows
that landed; the mark filter is a comparison of the bare column with a
literal, which Parquet and JDBC sources push down to the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.marks import format_mark
from promolake.schema import SOURCE_TABLES, TRACKED_TABLES, UPDATE_COLUMN
from promolake.operators.quality import count_copies
from promolake.settings import new_run_folder
from promolake.sources.rawzone import UNDONE, Commit, RawZone

LOAD_SUMMARY_DDL = "table_name STRING, previous_mark STRING, rows_loaded BIGINT, new_mark STRING"
SNAPSHOT_SUMMARY_DDL = "table_name STRING, rows_loaded BIGINT, mark STRING"


def _mark_literal(mark: str):
    return F.lit(mark).cast("timestamp_ntz")


def rows_changed_since(table: DataFrame, mark: str | None, column: str = UPDATE_COLUMN) -> DataFrame:
    """Rows written strictly after the mark (text); every row when there is no mark.

    Rows at the mark exactly, earlier rows and NULL timestamps are excluded.
    """
    if mark is None:
        return table
    return table.where(F.col(column) > _mark_literal(mark))


def _summary(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    df = spark.createDataFrame(rows, ddl)
    return df.select(
        *[
            F.col(c).cast("timestamp_ntz").alias(c) if c in ("previous_mark", "new_mark", "mark") else F.col(c)
            for c in df.columns
        ]
    )


def snapshot_load(spark: SparkSession, sources, zone: RawZone, tables=SOURCE_TABLES,
                  tracked=TRACKED_TABLES) -> DataFrame:
    """Copy every source table into the raw zone as a new snapshot.

    Tracked tables get a high-water mark: their newest non-NULL update time,
    microseconds kept (NULL when no row is dated). An empty table loads 0 rows.
    The new-data flag is cleared first: a snapshot is followed by a full rebuild.
    Returns (table_name, rows_loaded, mark).
    """
    zone.set_new_data_flag(False)
    out = []
    for name in tables:
        mark_column = UPDATE_COLUMN if name in tracked else None
        done = zone.write_batch(name, sources.table(name), kind="snapshot", mark_column=mark_column)
        out.append((name, done.rows, done.mark))
    return _summary(spark, out, SNAPSHOT_SUMMARY_DDL)


def _starting_point(zone: RawZone, table: str, saved: dict[str, str | None]):
    """The committed batches, the mark to load after, and the filter picking new rows.

    A table the zone already holds has had every undated row loaded, so only
    dated rows can be new, even when no dated row was seen yet. Otherwise the
    saved mark applies, and without one every row is new.
    """
    done = zone.commits(table)
    if done:
        marks = [c.mark for c in done if c.mark is not None]
        previous = marks[-1] if marks else None
        if previous is None:
            return done, None, lambda df: df.where(F.col(UPDATE_COLUMN).isNotNull())
        return done, previous, lambda df: rows_changed_since(df, previous)
    previous = saved.get(table)
    return done, previous, lambda df: rows_changed_since(df, previous)


def raise_flag(zone: RawZone) -> None:
    """Announce new rows before they are committed: a load that stops in between then
    costs a needless refresh, never a missed one."""
    if not zone.new_data_flag():
        zone.set_new_data_flag(True)


def incremental_load(spark: SparkSession, sources, zone: RawZone, saved_marks: dict[str, str | None] | None = None,
                     tracked=TRACKED_TABLES) -> DataFrame:
    """Append each tracked table's rows newer than its mark to the raw zone.

    The mark is the zone's own (its last commit) or, for a zone that has none
    yet, the saved mark passed in. Returns (table_name, previous_mark,
    rows_loaded, new_mark); new_mark is the newest update among the loaded rows,
    or the previous mark when nothing arrived. A second run loads 0 rows. A run
    that fails part-way is retried by running it again. When any rows arrived,
    the zone's new-data flag is raised.
    """
    saved = saved_marks or {}
    load = zone.next_load(tracked)
    out = []
    for name in tracked:
        _, previous, newer = _starting_point(zone, name, saved)
        delta = newer(sources.table(name))
        batch = zone.next_batch(name)
        count, seen = zone.stage(name, delta, batch, UPDATE_COLUMN)
        if count > 0:
            raise_flag(zone)
            zone.commit(name, [Commit(batch, "delta", count, previous, seen, load=load)])
        out.append((name, previous, count, seen if count > 0 else previous))
    return _summary(spark, out, LOAD_SUMMARY_DDL)


def detect_changes(sources, marks: dict[str, str | None], tracked=TRACKED_TABLES) -> DataFrame:
    """One row: how many tracked rows are newer than their table's mark, and whether any are.

    A single Spark job: per table a pushed-down filtered count, added together.
    """
    counts = None
    for name in tracked:
        n = rows_changed_since(sources.table(name).select(UPDATE_COLUMN), marks.get(name)).agg(
            F.count(F.lit(1)).alias("n")
        )
        counts = n if counts is None else counts.unionByName(n)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_rows"))
    return total.select("new_rows", (F.col("new_rows") > 0).alias("has_new_data"))


def catch_up_incremental_loads(spark: SparkSession, sources, zone: RawZone,
                               saved_marks: dict[str, str | None] | None = None,
                               window: str = "1 hour", tracked=TRACKED_TABLES, at_once: int = 720) -> DataFrame:
    """Replay the missed hourly loads after an outage, one committed batch per window.

    The backlog (rows newer than the mark) is cut into the windows an hourly
    schedule would have loaded: clock-aligned windows of ``window`` on
    last_update_date. Windows without rows are passed over. ``at_once`` windows are
    written to one folder in one pass; each is then committed as its own batch with
    its own row count and mark, taken from what was written, so the zone's history
    reads as if every hourly load had run. A catch-up that stops goes on from the last
    windows it committed. Rows newer than the windows seen at the start wait for the next
    load. Returns the combined summary, equal to a single incremental load.
    """
    saved = saved_marks or {}
    load = zone.next_load(tracked)
    out = []
    for name in tracked:
        done, previous, newer = _starting_point(zone, name, saved)
        backlog = newer(sources.table(name))
        slot = _window_index(F.col(UPDATE_COLUMN), window)
        dated = backlog.where(F.col(UPDATE_COLUMN).isNotNull())
        slots = [r[0] for r in dated.select(slot.alias("slot")).distinct().orderBy("slot").collect()]
        loaded, mark = 0, previous
        if previous is None and not done:
            # Without any mark the first load takes everything, undated rows included.
            batch = zone.next_batch(name)
            loaded, _ = zone.stage(name, backlog.where(F.col(UPDATE_COLUMN).isNull()), batch, None)
            if loaded:
                raise_flag(zone)
                zone.commit(name, [Commit(batch, "delta", loaded, None, None, load=load)])
        for first in range(0, len(slots), at_once):
            some = slots[first : first + at_once]
            starts, ends = _window_start(some[0], window), _window_start(some[-1] + 1, window)
            rows = dated.where((F.col(UPDATE_COLUMN) >= starts) & (F.col(UPDATE_COLUMN) < ends))
            commits = _load_windows(zone, name, rows, slot, mark, load)
            loaded += sum(c.rows for c in commits)
            mark = commits[-1].mark if commits else mark
        out.append((name, previous, loaded, mark))
    return _summary(spark, out, LOAD_SUMMARY_DDL)


def _load_windows(zone: RawZone, table: str, rows: DataFrame, slot, mark: str | None, load: int) -> list[Commit]:
    """Write the rows of some windows to one folder and commit each window as a batch."""
    batch = zone.next_batch(table)
    zone.stage(table, rows, batch, None)
    location = f"batch={batch}"
    written = zone.spark.read.format(zone.file_format).load(zone.batch_path(table, batch))
    newest = format_mark(F.max(UPDATE_COLUMN)).alias("mark")
    windows = written.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("rows"), newest).orderBy("slot").collect()
    commits = []
    for at, window in enumerate(windows):
        commits.append(Commit(batch + at, "delta", int(window["rows"]), mark, window["mark"], location, load))
        mark = window["mark"]
    if commits:
        raise_flag(zone)
    zone.commit(table, commits)
    return commits


def take_back_last_load(zone: RawZone, tracked=TRACKED_TABLES) -> bool:
    """Remove the rows of the latest incremental load from the raw zone; False if there is none.

    The marks fall back to those before the load, so the next one loads the same rows again.
    Call ``settle_taken_back`` once everything derived is published again: until then another
    call goes on with the same load instead of taking back the one before it.
    """
    stopped = [c.load for t in tracked for c in zone.unsettled(t, UNDONE)]
    loads = stopped or [c.load for t in tracked for c in zone.visible_batches(t) if c.load is not None]
    if not loads:
        return False
    raise_flag(zone)
    for name in tracked:
        batches = [c for c in zone.commits(name) + zone.unsettled(name, UNDONE) if c.load == max(loads)]
        zone.take_out(name, sorted(batches, key=lambda c: c.batch), UNDONE)
    return True


def settle_taken_back(zone: RawZone, tracked=TRACKED_TABLES) -> None:
    """Record that the load taken back is no longer part of anything published."""
    for name in tracked:
        zone.settle(name, UNDONE)


REPAIR_SUMMARY_DDL = "table_name STRING, rows_before BIGINT, rows_added BIGINT, rows_removed BIGINT, rows_after BIGINT"


def repair_raw_zone(spark: SparkSession, sources, zone: RawZone, tables=TRACKED_TABLES) -> DataFrame:
    """Make each table of the raw zone equal its source again, row for row and copy for copy.

    Loads miss rows that were written late under an old date or without one, and never see
    that the source has deleted rows. One aggregation of both sides counts the copies of every
    distinct row, and its result is kept: if rows are only missing, they are appended from there
    as a delta, and if the zone has rows too many, a new snapshot is written from there. So the
    source is read once, and no row is shuffled again. A second run finds nothing to do.

    Returns (table_name, rows_before, rows_added, rows_removed, rows_after).
    """
    out = []
    for name in tables:
        stored = zone.read(name)
        path = f"{new_run_folder(spark, 'repair')}/{name}"
        counted = count_copies(sources.table(name).select(*stored.columns), stored, "source_copies", "stored_copies")
        counted.write.option("compression", "zstd").parquet(path)
        rows = spark.read.parquet(path)
        missing, surplus = F.col("source_copies") - F.col("stored_copies"), F.col("stored_copies") - F.col("source_copies")
        added, removed = rows.agg(
            F.coalesce(F.sum(F.greatest(missing, F.lit(0))), F.lit(0)),
            F.coalesce(F.sum(F.greatest(surplus, F.lit(0))), F.lit(0)),
        ).first()
        before = sum(c.rows for c in zone.visible_batches(name))
        if added or removed:
            raise_flag(zone)
        if removed:
            _write_repaired(zone, name, _repeated(rows, F.col("source_copies"), stored.columns), "snapshot")
        elif added:
            _write_repaired(zone, name, _repeated(rows, missing, stored.columns), "delta")
        out.append((name, before, int(added), int(removed), before + int(added) - int(removed)))
    return spark.createDataFrame(out, REPAIR_SUMMARY_DDL)


def _repeated(rows: DataFrame, copies, columns) -> DataFrame:
    """Each row as often as ``copies`` says."""
    return rows.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(*columns)


def _write_repaired(zone: RawZone, table: str, rows: DataFrame, kind: str) -> None:
    """Commit repaired rows. The mark never goes back, or the next load would load rows twice."""
    batch, previous = zone.next_batch(table), zone.mark(table)
    count, newest = zone.stage(table, rows, batch, UPDATE_COLUMN)
    mark = max((m for m in (previous, newest) if m is not None), default=None)
    zone.commit(table, [Commit(batch, kind, count, previous, mark)])


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _window_seconds(window: str) -> int:
    amount, unit = window.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def _window_start(index: int, window: str):
    """The first moment of a window, as a literal that filters push down to the scan."""
    return _mark_literal(str(datetime(1970, 1, 1) + timedelta(seconds=index * _window_seconds(window))))


def _window_index(ts, window: str):
    """Number of the clock-aligned window holding a TIMESTAMP_NTZ, independent of time zone."""
    seconds = _window_seconds(window)
    since_epoch = (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
    return F.floor(since_epoch / seconds).cast("bigint")
