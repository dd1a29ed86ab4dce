"""Jobs that put the ledger right after the fact, without rewriting a row of it.

``book_corrections`` books the difference when a movement was sent again with another
quantity or product; ``repair_quarantine`` rescues quarantined rows that only letter case or outer white space kept out.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.joins import flag_membership
from larder.functions.rows import ntz_literal
from larder.operators.route import feed_files
from larder.operators.tables import BATCH_COLUMNS, dead_letter_enqueue, ledger_insert, next_dead_letter_id, one_movement_per_id
from larder.operators.validate import movement_ingest_checks, typed_movements
from larder.plans.jobs import Warehouse
from larder.schemas import MOVEMENT_COLUMNS, MOVEMENT_FEED_COLUMNS
from larder.session import written_once
from larder.sources.sinks import stamp, write_json_reports
from larder.sources.storage import read_run

CORRECTED = "corrected on redelivery"


def last_words(movement_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Per movement id, the accepted row of the last landed file that has one, chosen inside the file as at ingest."""
    newest_first = Window.orderBy(F.desc("landed_at"), F.desc("feed_file"))  # one row per landed file
    order = feed_files(movement_feed).select("feed_file", F.row_number().over(newest_first).alias("_file"))
    checked = movement_ingest_checks(movement_feed.select(*MOVEMENT_FEED_COLUMNS)).filter("is_valid")
    accepted = typed_movements(checked.join(products.select("sku").distinct(), "sku", "left_semi")).join(order, "feed_file")
    return one_movement_per_id(accepted.select(*BATCH_COLUMNS, "_file"), "_file").drop("_file")


def movement_corrections(movement_feed: DataFrame, products: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the ledger must add for each movement and product so that it agrees with the last word on the movement.

    A movement that moved to another product has two corrections, and one booked twice is corrected
    too. Movements without an accepted feed row are left alone. ``occurred_at`` is the last word's.
    """
    last = written_once(last_words(movement_feed, products).select("movement_id", "sku", "quantity", "occurred_at"), "last_words")
    held = ledger.select("movement_id", "sku", "quantity").join(last.select("movement_id", "occurred_at"), "movement_id")
    zero = F.lit(0).cast("bigint")
    booked = held.select("movement_id", "sku", "occurred_at", F.col("quantity").cast("bigint").alias("booked"), zero.alias("wanted"))
    wanted = last.select("movement_id", "sku", "occurred_at", zero.alias("booked"), F.col("quantity").cast("bigint").alias("wanted"))
    sums = booked.unionByName(wanted).groupBy("movement_id", "sku", "occurred_at").agg(
        F.sum("booked").alias("booked_quantity"), F.sum("wanted").alias("last_quantity")
    )
    return sums.withColumn("correction", F.col("last_quantity") - F.col("booked_quantity")).filter("correction != 0")


def book_corrections(wh: Warehouse, movement_feed: DataFrame, now: datetime) -> DataFrame:
    """Append every correction to the ledger as an ADJUST row under its movement's id; the corrections booked.

    What is left to correct follows from the ledger itself, so a second call, or one after a
    failure, books only what is still missing. A correction that doesn't fit a ledger quantity fails the job.
    """
    found = written_once(movement_corrections(movement_feed, wh.products(), wh.booked()), "corrections")
    rows = found.withColumns(
        {
            "movement_type": F.lit("ADJUST"),
            "quantity": F.col("correction").cast("int"),
            "reason": F.lit(CORRECTED),
            "inserted_at": ntz_literal(now),
        }
    )
    wh.store.append(rows.select(*MOVEMENT_COLUMNS), "movements", f"corrections/{stamp(now)}/{uuid.uuid4().hex}")
    return found.drop("occurred_at")


# Quarantine ------------------------------------------------------------------

TRIMMED = ["schema_version", "sku", "movement_type", "quantity", "occurred_at"]
UPPER = ["sku", "movement_type"]
SENT = "_sent"


def repaired(name: str) -> Column:
    """A feed column without outer white space, codes in capitals (a-z only, whatever the locale)."""
    text = F.trim(F.col(name), F.lit(" \t\r\n")) if name in TRIMMED else F.col(name)
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if name in UPPER else text


@dataclass
class RepairRun:
    appended: DataFrame
    counts: DataFrame  # for each file: repaired and still quarantined rows


def repair_quarantine(wh: Warehouse, now: datetime, run_key: str | None = None) -> RepairRun:
    """Take in the quarantined rows that pass the checks once repaired, as one batch over all files.

    Their text as it was sent, with the reasons it was rejected for, is kept in the table ``repaired``; rows that
    still fail stay in quarantine. The quarantine is replaced last, so a run that was cut off can be repeated.
    """
    store, run_key = wh.store, run_key or f"repair-{stamp(now)}"
    sent = F.struct(*MOVEMENT_FEED_COLUMNS, "rejection_reason").alias(SENT)
    rows = wh.quarantine().select(sent, *[repaired(c).alias(c) for c in MOVEMENT_FEED_COLUMNS])
    checked = written_once(flag_membership(movement_ingest_checks(rows), wh.products(), "sku", "_known"), "repaired")
    valid = typed_movements(checked.filter("is_valid"))
    dead_letters = wh.dead_letters()
    store.append(ledger_insert(valid.filter("_known"), wh.booked(), now), "movements", run_key)
    parked = dead_letter_enqueue(valid.filter(~F.col("_known")), dead_letters, now, next_dead_letter_id(dead_letters))
    store.append(parked, "dead_letters", run_key)
    store.append(checked.filter("is_valid").select(f"{SENT}.*"), "repaired", run_key)
    counts = checked.groupBy("feed_file").agg(
        F.count_if("is_valid").alias("repaired"), F.count_if(~F.col("is_valid")).alias("still_quarantined")
    )
    name = F.concat(F.lit("repair_report_"), "feed_file", F.lit(f"_{stamp(now)}.json"))
    write_json_reports(counts.withColumns({"_name": name, "_now": ntz_literal(now)}), wh.reports, "_name", "_now")
    store.snapshot(checked.filter(~F.col("is_valid")).select(f"{SENT}.*"), "quarantine", run_key)
    return RepairRun(read_run(store, "movements", run_key), counts)
