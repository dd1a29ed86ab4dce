"""A plain-Python, row-at-a-time statement of the jobs, used as a test oracle on small tables."""

from __future__ import annotations

from tests import bruteforce

CONTRACT = ["label", "category", "unit", "min_stock", "supplier_id", "published_at"]


def nulls_first(*values):
    return tuple((0, "") if v is None else (1, v) for v in values)


def accepted_catalogue(rows):
    out = []
    for r in rows:
        if bruteforce.by_version_failures(r):
            continue
        if r["supplier_id"] is not None and len(r["supplier_id"]) > 50:
            continue
        out.append(
            {
                "feed_file": r["feed_file"],
                "landed_at": r["landed_at"],
                "sku": r["sku"],
                "label": r["label"],
                "category": r["category"],
                "unit": r["unit"],
                "min_stock": bruteforce.integer(r["min_stock"]),
                "published_at": bruteforce.timestamp(r["published_at"]),
                "supplier_id": r["supplier_id"] if r["schema_version"] == "2.0" else None,
            }
        )
    return out


def catalogue_winners(accepted):
    best = {}
    for r in accepted:
        key = (-r["published_at"].timestamp(),) + nulls_first(*(r[c] for c in CONTRACT[:-1]))
        if r["sku"] not in best or key < best[r["sku"]][0]:
            best[r["sku"]] = (key, r)
    return {sku: r for sku, (_, r) in best.items()}


def upsert(products, accepted, now):
    """products: dict sku -> row dict."""
    out = {k: dict(v) for k, v in products.items()}
    for sku, w in catalogue_winners(accepted).items():
        row = {c: w[c] for c in CONTRACT}
        row["sku"] = sku
        row["inserted_at"] = out[sku]["inserted_at"] if sku in out else now
        out[sku] = row
    return out


def usable_movements(rows):
    out = []
    for r in rows:
        if bruteforce.movement_failures(r) or len(r["movement_id"]) > 36:
            continue
        out.append(
            {
                "movement_id": r["movement_id"],
                "sku": r["sku"],
                "movement_type": r["movement_type"],
                "quantity": bruteforce.integer(r["quantity"]),
                "reason": r["reason"],
                "occurred_at": bruteforce.timestamp(r["occurred_at"]),
            }
        )
    return out


def one_per_id(rows):
    best = {}
    for r in rows:
        key = nulls_first(r["occurred_at"], r["sku"], r["movement_type"], r["quantity"], r["reason"])
        if r["movement_id"] not in best or key < best[r["movement_id"]][0]:
            best[r["movement_id"]] = (key, r)
    return [r for _, r in best.values()]


def ingest_movements(products, ledger_ids, parked_ids, rows, now):
    """Returns (appended ledger rows, new dead letters without ids)."""
    usable = usable_movements(rows)
    accepted = [r for r in usable if r["sku"] in products]
    orphans = [r for r in usable if r["sku"] not in products]
    appended = [dict(r, inserted_at=now) for r in one_per_id(accepted) if r["movement_id"] not in ledger_ids]
    parked = [
        dict(r, rejection_reason="unknown_sku", rejected_at=now, status="PENDING")
        for r in one_per_id(orphans)
        if r["movement_id"] not in parked_ids
    ]
    return appended, parked


def replay(dead_letters, products, ledger_ids, now):
    """Returns (appended rows, next dead letters)."""
    replayable = [d for d in dead_letters if d["status"] == "PENDING" and d["sku"] in products]
    rows = [
        {k: d[k] for k in ("movement_id", "sku", "movement_type", "quantity", "reason", "occurred_at")}
        for d in replayable
        if None not in (d["movement_id"], d["movement_type"], d["quantity"], d["occurred_at"])
    ]
    appended = [dict(r, inserted_at=now) for r in one_per_id(rows) if r["movement_id"] not in ledger_ids]
    nxt = []
    for d in dead_letters:
        if d["status"] == "PENDING" and d["sku"] in products:
            d = dict(d, status="REPLAYED", rejected_at=now)
        nxt.append(d)
    return appended, nxt


def files_in_order(rows):
    files = {}
    for r in rows:
        files[r["feed_file"]] = r["landed_at"]
    return sorted(files.items(), key=lambda f: (f[1], f[0]))
