"""The inventory jobs: ingest catalogue and movement files, replay, report.

State lives in a ``Warehouse``: a ``TableStore`` of run folders for the
catalogue, ledger, dead letters and quarantine, plus a reports folder. Each job
reads the current tables, computes the next state with DataFrame operators and
writes new runs keyed by the job's run key, so a retried or restarted job skips
work already done and never writes a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from larder.functions.joins import flag_membership, keys_present
from larder.operators.route import feed_files, only_newest_file
from larder.operators.tables import (
    BATCH_COLUMNS,
    catalogue_states,
    catalogue_upsert,
    dead_letter_enqueue,
    is_complete,
    ledger_insert,
    new_dead_letters,
    next_dead_letter_id,
    one_movement_per_id,
    replayed_versions,
    replay_rows,
    replayable,
)
from larder.operators.analytics import inventory_status
from larder.operators.contracts import PENDING, REPLAYED
from larder.operators.validate import (
    align_to_storage,
    catalogue_ingest_checks,
    movement_ingest_checks,
    split,
    typed_movements,
)
from larder.schemas import (
    CATALOGUE_FEED,
    CATALOGUE_FEED_COLUMNS,
    DEAD_LETTER_COLUMNS,
    DEAD_LETTERS,
    MOVEMENT_COLUMNS,
    MOVEMENT_FEED,
    MOVEMENT_FEED_COLUMNS,
    MOVEMENTS,
    PRODUCT_COLUMNS,
    PRODUCTS,
)
from larder.sources.inbox import inbox_files, latest_inbox_file, read_feed_csv, read_feed_files
from larder.sources.sinks import (
    has_rows,
    stamp,
    write_inventory_report,
    write_json_report,
    write_json_reports,
    write_rejected_files,
    write_rejected_rows,
)
from larder.session import written_once
from larder.sources.storage import APPEND, SNAPSHOT, Run, TableStore, digest, exists, read_run

QUARANTINE = StructType([*MOVEMENT_FEED.fields, StructField("rejection_reason", StringType(), True)])
MOVEMENT_BACKFILL = "movement-backfill"
DAILY_CATALOGUE, DAILY_MOVEMENTS = "daily-catalogue", "daily-movements"
ARCHIVE, OPENING = "archived_movements", "OPENING-"
STATES = "catalogue_states"
STAGES = StructType([StructField("stage", StringType(), True)])


@dataclass
class Warehouse:
    """A deployment's state folder: tables as run folders, plus reports."""

    spark: SparkSession
    root: str
    bases: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.store = TableStore(
            self.spark,
            f"{self.root}/tables",
            dict(self.bases),
            {
                "products": PRODUCTS,
                "movements": MOVEMENTS,
                "dead_letters": DEAD_LETTERS,
                "quarantine": QUARANTINE,
                "repaired": QUARANTINE,
                "stages": STAGES,
                "withdrawn": STAGES,
                ARCHIVE: StructType([*MOVEMENTS.fields, StructField("month", StringType(), True)]),
                STATES: StructType([*PRODUCTS.fields, *[StructField(c, IntegerType(), True) for c in ("_from", "_until", "_since")]]),
            },
            keys={"dead_letters": "id"},
        )
        self.widen_closed_ledger()

    def widen_closed_ledger(self) -> None:
        """Once the ledger was closed, its quantities are 64-bit: an opening row holds a whole stock."""
        if self.closes():
            fields = [StructField(f.name, LongType(), True) if f.name == "quantity" else f for f in MOVEMENTS.fields]
            self.store.schemas["movements"] = StructType(fields)

    def closes(self) -> list[Run]:
        """The archive's runs whose rows have left the open ledger."""
        archived = self.store.runs(ARCHIVE)
        done = {run.key for run in self.store.runs("movements")} if archived else set()
        return [run for run in archived if run.key in done]

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def products(self) -> DataFrame:
        return self.store.read("products")

    def ledger(self) -> DataFrame:
        return self.store.read("movements")

    def archive(self) -> DataFrame:
        """The movements that closes took out of the ledger, with the ``month`` whose folder holds them."""
        parts = [self.store.rows_of(ARCHIVE, [run]) for run in self.closes()]  # folders by month are read one root at a time
        return reduce(DataFrame.unionByName, parts) if parts else self.store.rows_of(ARCHIVE, [])

    def booked(self) -> DataFrame:
        """All movements ever booked: those of the ledger, without opening rows, and those archived."""
        if not self.closes():
            return self.ledger()
        return self.ledger().filter(~is_opening()).unionByName(self.archive().select(*MOVEMENT_COLUMNS))

    def dead_letters(self) -> DataFrame:
        return self.store.read("dead_letters")

    def quarantine(self) -> DataFrame:
        return self.store.read("quarantine")


def is_opening() -> Column:
    """Whether a ledger row carries a closed period's stock forward. Movements that were sent always have a reason."""
    named = F.col("movement_id") == F.concat(F.lit(OPENING), F.col("sku"))
    return F.coalesce(named & (F.col("movement_type") == "ADJUST") & F.col("reason").isNull(), F.lit(False))


# Catalogue ----------------------------------------------------------------


@dataclass
class CatalogueRun:
    valid: int
    rejected: int
    skipped: bool
    products: DataFrame
    rejects_path: str | None = None


def ingest_catalogue_file(wh: Warehouse, rows: DataFrame, feed_file: str, now: datetime, run_key: str) -> CatalogueRun:
    """Validate one file's rows by version, upsert the catalogue, publish its snapshot.

    A run whose key already completed is not repeated: the current catalogue is
    returned with zero counts.
    """
    store = wh.store
    if store.has_run("products", run_key):
        return CatalogueRun(0, 0, False, wh.products())
    checked = catalogue_ingest_checks(rows.select(*CATALOGUE_FEED_COLUMNS)).persist()
    try:
        valid, rejected = split(checked)
        stats = checked.agg(F.count_if("is_valid").alias("v"), F.count_if(~F.col("is_valid")).alias("r")).collect()[0]
        current = wh.products()
        upserted = catalogue_upsert(current, align_to_storage(valid), now)
        rejects = None
        if stats["r"]:
            rejects = write_rejected_rows(rejected, f"{wh.reports}/rejected_catalogue", feed_file, now, known=True)
        store.snapshot(upserted.orderBy("sku"), "products", run_key)
    finally:
        checked.unpersist()
    return CatalogueRun(int(stats["v"]), int(stats["r"]), False, wh.products(), rejects)


def ingest_catalogue(wh: Warehouse, catalogue_feed: DataFrame, now: datetime) -> CatalogueRun:
    """Ingest the newest file of a feed; with no file, still publish the snapshot."""
    newest = only_newest_file(catalogue_feed.select(*CATALOGUE_FEED_COLUMNS)).persist()
    try:
        name = newest.select("feed_file").limit(1).collect()
        if not name:
            wh.store.snapshot(wh.products().orderBy("sku"), "products", f"catalogue-empty-{stamp(now)}")
            return CatalogueRun(0, 0, True, wh.products())
        feed_file = name[0]["feed_file"]
        return ingest_catalogue_file(wh, newest, feed_file, now, f"catalogue-{stamp(now)}-{feed_file}")
    finally:
        newest.unpersist()


def ingest_catalogue_inbox(wh: Warehouse, inbox: str, now: datetime, multi_line: bool = False) -> CatalogueRun:
    """Ingest the newest CSV file of an inbox folder (by modification time)."""
    found = latest_inbox_file(wh.spark, inbox)
    if found is None:
        wh.store.snapshot(wh.products().orderBy("sku"), "products", f"catalogue-empty-{stamp(now)}")
        return CatalogueRun(0, 0, True, wh.products())
    path, feed_file = found
    rows = read_feed_csv(wh.spark, path, CATALOGUE_FEED_COLUMNS, multi_line)
    return ingest_catalogue_file(wh, rows, feed_file, now, f"catalogue-{stamp(now)}-{feed_file}")


# Movements ----------------------------------------------------------------


@dataclass
class MovementRun:
    appended: DataFrame
    total_records: int
    rejected_records: int
    invalid_records: int
    report_path: str | None = None


def ingest_movement_file(
    wh: Warehouse,
    rows: DataFrame,
    feed_file: str,
    now: datetime,
    run_key: str,
) -> MovementRun:
    """Validate one movement file, append known-product rows, park the orphans.

    Invalid rows go to the quarantine with their reasons; orphans become
    PENDING dead letters once per movement id; accepted rows are appended to
    the ledger as one run.
    """
    store = wh.store
    if store.has_run("movements", run_key) and store.has_run("dead_letters", run_key):
        return MovementRun(read_run(store, "movements", run_key), 0, 0, 0)
    products, ledger, dead_letters = wh.products(), wh.booked(), wh.dead_letters()
    checked = movement_ingest_checks(rows.select(*MOVEMENT_FEED_COLUMNS))
    flagged = flag_membership(checked, products, "sku", "_known").persist()
    try:
        counts = flagged.agg(
            F.count_if("is_valid").alias("t"),
            F.count_if(F.col("is_valid") & ~F.col("_known")).alias("o"),
            F.count_if(~F.col("is_valid")).alias("i"),
        ).collect()[0]
        total, orphans, invalid = int(counts["t"]), int(counts["o"]), int(counts["i"])
        rejected = flagged.filter(~F.col("is_valid")).select(*MOVEMENT_FEED_COLUMNS, "rejection_reason")
        store.append(rejected, "quarantine", run_key)
        routed = typed_movements(flagged.filter("is_valid").drop("is_valid", "rejection_reason"))
        accepted = routed.filter("_known")
        parked = routed.filter(~F.col("_known"))
        start = next_dead_letter_id(dead_letters)
        store.append(ledger_insert(accepted, ledger, now), "movements", run_key)
        report = None
        if orphans:
            rate = flagged.filter("is_valid").agg(
                F.count(F.lit(1)).alias("total_records"), F.count_if(~F.col("_known")).alias("rejected_records")
            )
            rate = rate.withColumn("rejection_rate", F.col("rejected_records").cast("double") / F.col("total_records"))
            stem = feed_file.rsplit(".", 1)[0]
            report = write_json_report(rate, f"{wh.reports}/rejection_report_{stem}_{stamp(now)}.json", now)
        # Last, so that a completed run implies every other output is written.
        store.append(dead_letter_enqueue(parked, dead_letters, now, start), "dead_letters", run_key)
    finally:
        flagged.unpersist()
    return MovementRun(read_run(store, "movements", run_key), total, orphans, invalid, report)


def ingest_movements(wh: Warehouse, movement_feed: DataFrame, now: datetime) -> MovementRun | None:
    """Ingest the newest movement file of a feed; None when there is no file."""
    newest = only_newest_file(movement_feed.select(*MOVEMENT_FEED_COLUMNS)).persist()
    try:
        name = newest.select("feed_file").limit(1).collect()
        if not name:
            return None
        feed_file = name[0]["feed_file"]
        return ingest_movement_file(wh, newest, feed_file, now, f"movements-{stamp(now)}-{feed_file}")
    finally:
        newest.unpersist()


def ingest_movements_inbox(wh: Warehouse, inbox: str, now: datetime, multi_line: bool = False) -> MovementRun | None:
    """Ingest the newest CSV file of a movement inbox; None for an empty inbox."""
    found = latest_inbox_file(wh.spark, inbox)
    if found is None:
        return None
    path, feed_file = found
    rows = read_feed_csv(wh.spark, path, MOVEMENT_FEED_COLUMNS, multi_line)
    return ingest_movement_file(wh, rows, feed_file, now, f"movements-{stamp(now)}-{feed_file}")


# Replay and report ----------------------------------------------------------


@dataclass
class ReplayRun:
    appended: DataFrame
    replayed: int
    still_pending: int
    incomplete: int = 0  # of the replayed ones, those that lack a value the ledger requires


def replay_rejected(wh: Warehouse, now: datetime, run_key: str | None = None) -> ReplayRun:
    """Move pending dead letters whose product is now known into the ledger.

    The ledger is written first and the dead-letter statuses second; both are
    keyed by the run, so a retry after a failure between them converges. Only
    the replayed dead letters are written, as an update run.
    """
    run_key = run_key or f"replay-{stamp(now)}"
    store = wh.store
    dead_letters, products, ledger = wh.dead_letters(), wh.products(), wh.booked()
    known = products.select("sku").distinct().persist()
    try:
        counts = flag_membership(dead_letters.filter(F.col("status") == PENDING), known, "sku", "_k").agg(
            F.count_if("_k").alias("replayable"),
            F.count_if(~F.col("_k")).alias("still"),
            F.count_if(F.col("_k") & ~is_complete()).alias("incomplete"),
        ).collect()[0]
        store.append(replay_rows(dead_letters, known, ledger, now), "movements", run_key)
        store.update(replayed_versions(dead_letters, known, now), "dead_letters", run_key)
    finally:
        known.unpersist()
    return ReplayRun(read_run(store, "movements", run_key), int(counts["replayable"]), int(counts["still"]), int(counts["incomplete"]))


def inventory_analytics(wh: Warehouse, now: datetime) -> DataFrame | None:
    """Write the stock status report as a timestamped CSV; None when the ledger is empty."""
    ledger = wh.ledger()
    if not has_rows(ledger):
        return None
    report = inventory_status(ledger, wh.products()).persist()
    write_inventory_report(report, wh.reports, now)
    return report


# Backfills ------------------------------------------------------------------


#: A landed file's name, landing time and run key.
LandedFile = tuple[str, datetime, str]


def _ordered_files(feed: DataFrame) -> list[tuple[str, datetime]]:
    """Landed files in landing order (one row per file, read to the driver)."""
    rows = feed_files(feed).orderBy("landed_at", "feed_file").collect()
    return [(r["feed_file"], r["landed_at"]) for r in rows]


def _file_keys(files: list[tuple[str, datetime]], job: str) -> list[LandedFile]:
    """Each file with its run key: the job, when the file landed, and its name."""
    return [(name, landed_at, _file_key(job, name, landed_at)) for name, landed_at in files]


def _file_key(job: str, name: str, landed_at: datetime) -> str:
    return f"{job}/{landed_at.isoformat()}/{name}"


#: Catalogue rows that a task writes when the snapshots of many files are written together.
SNAPSHOT_ROWS = 500_000


def ingest_catalogue_files(wh: Warehouse, feed: DataFrame, files: dict[int, LandedFile], reports: dict[str, str] | None = None) -> DataFrame:
    """Ingest landed files, in the order of their numbers, as if one after another, but as one set.

    A product's versions follow from the files that bring it, so the number of Spark jobs doesn't grow with
    the files. Each file still gets its own reject file (named after ``reports[name]``, if given) and its own
    snapshot of the whole catalogue. Returns every product with ``_since``, the number of the file that brought
    it (-1: stored before).

    What the files make of the catalogue is written before the first snapshot. A retry finds it and
    publishes the snapshots that are still missing.
    """
    store, keys = wh.store, {place: key for place, (*_, key) in enumerate(files.values())}
    own, runs = {digest(key) for key in keys.values()}, store.runs("products")
    before = next((run.name for run in reversed(runs) if run.key not in own), "")
    plan = "states/" + digest("\n".join([before, *keys.values()]))
    done = {run.key for run in runs}
    if not store.has_run(STATES, plan):
        new = [(name, number, place, landed_at) for place, (number, (name, landed_at, key)) in enumerate(files.items()) if digest(key) not in done]
        order = wh.spark.createDataFrame(new, "feed_file string, _file int, _place int, _now timestamp_ntz")
        checked = catalogue_ingest_checks(feed.select(*CATALOGUE_FEED_COLUMNS)).join(written_once(order, "files"), "feed_file")
        valid, rejected = split(written_once(checked, "checked"))
        names = {number: ((reports or {}).get(name, name), landed_at) for name, number, _, landed_at in new}
        rejected = rejected.select(*CATALOGUE_FEED_COLUMNS, "rejection_reason", "_file")
        write_rejected_files(rejected, f"{wh.reports}/rejected_catalogue", "_file", names)
        store.append(catalogue_states(wh.products(), align_to_storage(valid), len(files)), STATES, plan)
    states = read_run(store, STATES, plan)
    if own - done:
        store.write_parts(catalogue_snapshots(states, len(files)), "products", SNAPSHOT, "_place", keys)
    return states.groupBy("sku").agg(F.min("_since").alias("_since"))


def catalogue_snapshots(states: DataFrame, n_files: int) -> DataFrame:
    """The whole catalogue after each file, ordered by ``_place`` and sku, from ``catalogue_states``.

    Rows are dealt out before they are repeated for every file they hold for, so what is shuffled stays small.
    """
    total = states.agg(F.sum(F.col("_until") - F.col("_from"))).first()[0] or 0
    some = max(1, min(n_files, SNAPSHOT_ROWS * n_files // max(1, total)))  # files that a task takes together
    block = F.explode(F.sequence(F.expr(f"_from div {some}"), F.expr(f"(_until - 1) div {some}")))
    dealt = states.withColumn("_block", block).repartitionByRange(total // SNAPSHOT_ROWS + 1, "_block", "sku")
    first, last = F.greatest("_from", F.col("_block") * some), F.least(F.col("_until"), (F.col("_block") + 1) * some) - 1
    rows = dealt.withColumn("_place", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    return rows.select(*PRODUCT_COLUMNS, "_place").sortWithinPartitions("_place", "sku")


def catalogue_backfill(wh: Warehouse, catalogue_feed: DataFrame, job: str = "catalogue-backfill") -> DataFrame:
    """Apply every landed catalogue file in landing order, as one upsert per file.

    Each file is an ingest run with now = its landing time and its own
    snapshot and reject file. Later calls take in only files that are new since.
    """
    feed = catalogue_feed.select(*CATALOGUE_FEED_COLUMNS)
    done = {run.key for run in wh.store.runs("products")}
    new = [f for f in _file_keys(_ordered_files(feed), job) if digest(f[2]) not in done]
    if new:
        ingest_catalogue_files(wh, feed, dict(enumerate(new)))
    return wh.products()


def ingest_movement_files(
    wh: Warehouse,
    feed: DataFrame,
    files: dict[int, LandedFile],
    reports: dict[str, str] | None = None,
    since: DataFrame | None = None,
    replays: dict[int, LandedFile] | None = None,
) -> None:
    """Ingest landed files, in the order of their numbers, as if one after another, but as one set.

    The first file to bring a movement id supplies its row, so one aggregation decides for all
    files, and the number of Spark jobs doesn't grow with them. Each file still gets its own run in the
    quarantine, the ledger and the dead letters, and its own report (named after ``reports[name]``, if given). The dead letters come
    last: a file counts as done once they are written, and a retry takes up the others.

    ``since`` tells which file brought each product (see ``ingest_catalogue_files``); without it, all stored ones are
    known from the start. ``replays`` are the catalogue files after which parked movements of known products are replayed.
    """
    store, replays = wh.store, replays or {}
    keys = {number: key for number, (*_, key) in files.items()}
    replay_keys = {number: key for number, (*_, key) in replays.items()}
    order = wh.spark.createDataFrame(
        [(name, (reports or {}).get(name, name), number, landed_at) for number, (name, landed_at, _) in files.items()],
        "feed_file string, _report string, _file int, _now timestamp_ntz",
    )
    if since is None:
        since = wh.products().select("sku", F.lit(-1).alias("_since")).distinct()
    since = written_once(since, "since") if replays else since
    checked = movement_ingest_checks(feed.select(*MOVEMENT_FEED_COLUMNS)).join(written_once(order, "files"), "feed_file")
    known = F.coalesce(F.col("_since") < F.col("_file"), F.lit(False))
    flagged = written_once(checked.join(since, "sku", "left").withColumn("_known", known).drop("_since"), "checked")
    valid = typed_movements(flagged.filter("is_valid"))
    rejected = flagged.filter(~F.col("is_valid")).select(*MOVEMENT_FEED_COLUMNS, "rejection_reason", "_file")
    if files:
        store.append_parts(rejected, "quarantine", "_file", keys)

    dead_letters = wh.dead_letters()
    parked = first_in_files(valid.filter(~F.col("_known")), dead_letters)
    accepted = valid.filter("_known").select(*BATCH_COLUMNS, "_file", "_now")
    if replays:
        parked = written_once(parked, "parked")
        waiting = dead_letters.filter(F.col("status") == PENDING).select(*BATCH_COLUMNS).unionByName(parked.select(*BATCH_COLUMNS))
        accepted = accepted.unionByName(when_replayed(waiting, since, replays).filter(is_complete()))
    accepted = first_in_files(accepted, wh.booked()).withColumn("inserted_at", F.col("_now"))
    store.append_parts(accepted.select(*MOVEMENT_COLUMNS, "_file"), "movements", "_file", dict(sorted((keys | replay_keys).items())))

    if files:
        counts = flagged.filter("is_valid").groupBy("_report", "_now").agg(
            F.count(F.lit(1)).alias("total_records"), F.count_if(~F.col("_known")).alias("rejected_records")
        )
        rate = F.col("rejected_records").cast("double") / F.col("total_records")
        stem = F.regexp_replace("_report", r"(?s)(.)\.[^.]*\z", "$1")
        name = F.concat(F.lit("rejection_report_"), stem, F.lit("_"), F.date_format("_now", "yyyyMMdd'T'HHmmss"), F.lit(".json"))
        written = counts.filter("rejected_records > 0").withColumns({"rejection_rate": rate, "_name": name}).drop("_report")
        write_json_reports(written, wh.reports, "_name", "_now")
        parked = new_dead_letters(parked, F.col("_now"), next_dead_letter_id(dead_letters), "_file")
        store.append_parts(parked, "dead_letters", "_file", keys)
    if replays:
        replayed = when_replayed(wh.dead_letters().filter(F.col("status") == PENDING), since, replays)
        replayed = replayed.withColumns({"status": F.lit(REPLAYED), "rejected_at": F.col("_now")})
        store.update_parts(replayed.select(*DEAD_LETTER_COLUMNS, "_file"), "dead_letters", "_file", replay_keys)


def when_replayed(waiting: DataFrame, since: DataFrame, replays: dict[int, LandedFile]) -> DataFrame:
    """The parked movements whose product is known by one of ``replays``, with its number ``_file`` and time ``_now``.

    That is the file that brought the product; movements of products known before wait for the first replay.
    """
    times = waiting.sparkSession.createDataFrame([(n, landed_at) for n, (_, landed_at, _) in replays.items()], "_file int, _now timestamp_ntz")
    due = waiting.join(since, "sku").withColumn("_file", F.greatest("_since", F.lit(min(replays)))).drop("_since")
    return due.join(F.broadcast(times), "_file")


def first_in_files(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per movement id that ``stored`` lacks: that of the first file, chosen there as for one file."""
    batch = written_once(one_movement_per_id(rows.select(*BATCH_COLUMNS, "_file", "_now"), "_file"), "batch")
    return batch.join(keys_present(stored, batch, "movement_id"), "movement_id", "left_anti")


def movement_backfill(wh: Warehouse, movement_feed: DataFrame, job: str = MOVEMENT_BACKFILL) -> DataFrame:
    """Ingest every landed movement file in landing order; all rows this job appended to the ledger.

    Later calls take in only files that are new since, however old their landing time is.
    """
    store = wh.store
    feed = movement_feed.select(*MOVEMENT_FEED_COLUMNS)
    done = {r.key for r in store.runs("movements")} & {r.key for r in store.runs("dead_letters")}
    new = [f for f in _file_keys(_ordered_files(feed), job) if digest(f[2]) not in done]
    if new:
        ingest_movement_files(wh, feed, dict(enumerate(new)))
    return store.read_runs("movements", job)


def withdraw_movement_file(wh: Warehouse, movement_feed: DataFrame, feed_file: str, job: str = MOVEMENT_BACKFILL) -> DataFrame:
    """Take back what a landed file brought into the ledger and dead letters; the backfill's rows as they then stand.

    ``movement_feed`` still holds all files that ``job`` took in. Where a later file brought the same
    movement, its row takes the place of the withdrawn one, in that file's own run. The withdrawn file's
    runs become empty but keep their keys, so that the file isn't ingested again. A withdrawal that was cut off can be run again; a second one,
    or one of a name that never landed, changes nothing. Parked movements that were replayed since can't be taken back.
    """
    store = wh.store
    files = _file_keys(_ordered_files(movement_feed), job)
    keys = {number: key for number, (*_, key) in enumerate(files)}
    own = next((number for number, (name, *_) in enumerate(files) if name == feed_file), None)
    if own is None:
        return store.read_runs("movements", job)
    store.append(wh.spark.createDataFrame([], STAGES), "withdrawn", keys[own])
    gone = {run.key for run in store.runs("withdrawn")}
    later = wh.spark.createDataFrame(
        [(name, number, landed_at) for number, (name, landed_at, key) in enumerate(files) if number > own and digest(key) not in gone],
        "feed_file string, _file int, _now timestamp_ntz",
    )
    for table, known in (("movements", True), ("dead_letters", False)):
        run = next((r for r in store.runs(table) if r.key == digest(keys[own])), None)
        if run is None or not has_rows(read_run(store, table, keys[own])):
            continue
        if any(r.kind != APPEND and r.seq > run.seq for r in store.runs(table)):
            raise ValueError(f"{feed_file} can't be withdrawn: {table} was compacted or updated after it")
        taken = written_once(read_run(store, table, keys[own]), "withdrawn")
        rows = movement_feed.select(*MOVEMENT_FEED_COLUMNS).join(written_once(later, "files"), "feed_file")
        rows = rows.join(taken.select("movement_id"), "movement_id", "left_semi")
        checked = flag_membership(movement_ingest_checks(rows), wh.products(), "sku", "_known").filter(F.col("is_valid") & (F.col("_known") == known))
        supplied = first_in_files(typed_movements(checked), wh.spark.createDataFrame([], taken.schema))
        if known:
            supplied = supplied.withColumn("inserted_at", F.col("_now")).select(*MOVEMENT_COLUMNS, "_file")
        else:
            supplied = new_dead_letters(supplied, F.col("_now"), next_dead_letter_id(wh.dead_letters()), "_file")
        supplied = written_once(supplied, "supplied")
        changed = {r[0]: keys[r[0]] for r in supplied.select("_file").distinct().orderBy("_file").collect()}
        numbers = {digest(key): number for number, key in changed.items()}
        runs = [r for r in store.runs(table) if r.key in numbers]
        rows = supplied
        if runs:
            places = F.broadcast(wh.spark.createDataFrame([(r.name, numbers[r.key]) for r in runs], "_run string, _file int"))
            held = store.rows_with_run(table, runs).join(places, "_run").drop("_run")
            rows = rows.unionByName(held.join(supplied.select("movement_id"), "movement_id", "left_anti"))
        # The withdrawn file's empty run comes last, as it is what ends a withdrawal.
        store.append_parts(rows, table, "_file", changed | {own: keys[own]}, again=True)
    return store.read_runs("movements", job)


INTAKE_COUNTS = ["n_invalid", "n_appended", "n_already_stored", "n_parked", "n_already_parked"]


def movement_intake_audit(wh: Warehouse, movement_feed: DataFrame, job: str = MOVEMENT_BACKFILL) -> DataFrame:
    """What became of every row of each landed file: n_rows and five counts that should add up to it.

    What was stored is counted in the stored runs. Of the other usable rows, those whose movement id
    the ledger (unknown products: the dead letters) holds count as already stored. A row that is nowhere is in no
    count, so files with lost rows stand out; see ``unaccounted``.
    """
    store, feed = wh.store, movement_feed.select(*MOVEMENT_FEED_COLUMNS)
    files = _file_keys(_ordered_files(feed), job)
    stored = {table: store.rows_per_run(table, [key for *_, key in files]) for table in ("quarantine", "movements", "dead_letters")}
    runs = [(name, *[stored[table][key] for table in stored]) for name, _, key in files]
    runs = wh.spark.createDataFrame(runs, "feed_file string, n_invalid bigint, n_appended bigint, n_parked bigint")
    checked = flag_membership(movement_ingest_checks(feed), wh.products(), "sku", "_known").filter("is_valid")
    usable = written_once(checked.groupBy("feed_file", "movement_id", "_known").agg(F.count(F.lit(1)).alias("n")), "usable")
    held = {"_in_ledger": wh.booked(), "_parked": wh.dead_letters()}
    for flag, table in held.items():
        usable = flag_membership(usable, keys_present(table, usable, "movement_id"), "movement_id", flag)
    found = usable.groupBy("feed_file").agg(
        *[F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name) for name, test in (("_stored", F.expr("_known and _in_ledger")), ("_waiting", F.expr("not _known and _parked")))]
    )
    every = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = every.join(runs, "feed_file").join(found, "feed_file", "left").na.fill(0)
    counts = counts.withColumns({"n_already_stored": F.col("_stored") - F.col("n_appended"), "n_already_parked": F.col("_waiting") - F.col("n_parked")})
    return counts.select("feed_file", "n_rows", *INTAKE_COUNTS)


def unaccounted(audit: DataFrame) -> DataFrame:
    """The files of a ``movement_intake_audit`` whose counts don't add up or can't be."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in INTAKE_COUNTS])
    return audit.filter((total != F.col("n_rows")) | (F.least(*INTAKE_COUNTS) < 0))


def daily_inventory_run(
    wh: Warehouse, catalogue_feed: DataFrame, movement_feed: DataFrame, now: datetime
) -> DataFrame:
    """Catalogue files, then movement files, then replay, then the stock report.

    Only files that are new since the last day's run are taken in. Each stage records a
    marker when it completes; a rerun resumes at the first incomplete stage, and stages
    that were cut off resume file by file.
    """
    store = wh.store
    prefix = f"daily-{stamp(now)}"
    empty = wh.spark.createDataFrame([], STAGES)

    def stage(name: str, work) -> None:
        key = f"{prefix}-{name}"
        if not store.has_run("stages", key):
            work()
            store.append(empty, "stages", key)

    stage("catalogue", lambda: catalogue_backfill(wh, catalogue_feed, DAILY_CATALOGUE))
    stage("movements", lambda: movement_backfill(wh, movement_feed, DAILY_MOVEMENTS))
    stage("replay", lambda: replay_rejected(wh, now, f"{prefix}-replay"))
    stage("report", lambda: inventory_analytics(wh, now))
    return inventory_status(wh.ledger(), wh.products())


def daily_inbox_run(wh: Warehouse, catalogue_inbox: str, movement_inbox: str, now: datetime, multi_line: bool = True) -> DataFrame:
    """``daily_inventory_run`` straight from the two inboxes of CSV files.

    Only files that no earlier run took in are read, however old their modification time is.
    """
    feeds = []
    for inbox, schema, table, job in (
        (catalogue_inbox, CATALOGUE_FEED, "products", DAILY_CATALOGUE),
        (movement_inbox, MOVEMENT_FEED, "dead_letters", DAILY_MOVEMENTS),
    ):
        done = {run.key for run in wh.store.runs(table)}
        files = inbox_files(wh.spark, inbox).select("path", "feed_file", "landed_at").collect() if exists(wh.spark, inbox) else []
        new = [r["path"] for r in files if digest(_file_key(job, r["feed_file"], r["landed_at"])) not in done]
        feeds.append(read_feed_files(wh.spark, new, schema, multi_line))
    return daily_inventory_run(wh, *feeds, now)
