"""Reports without a SQL statement, checked against plain-Python versions on the stored tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from larder.plans import runs
from tests import bruteforce, simulate
from tests.conftest import data_dir
from tests.test_jobs_simulated import load

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalogue_change_history(spark, folder):
    t, d = load(spark, folder)
    current = {sku: dict(r) for sku, r in d["products"].items()}
    versions = defaultdict(list)
    for sku, r in current.items():
        versions[sku].append([r["inserted_at"], None] + [r[c] for c in simulate.CONTRACT])
    by_instant = defaultdict(list)
    for name, landed_at in simulate.files_in_order(d["catalogue_feed"]):
        by_instant[landed_at].append(name)
    for landed_at in sorted(by_instant):
        state = {}
        for name in sorted(by_instant[landed_at]):
            rows = [r for r in d["catalogue_feed"] if r["feed_file"] == name]
            state.update(simulate.catalogue_winners(simulate.accepted_catalogue(rows)))
        for sku, w in state.items():
            values = [w[c] for c in simulate.CONTRACT]
            if versions[sku] and versions[sku][-1][2:] == values:
                continue
            if versions[sku]:
                versions[sku][-1][1] = landed_at
            versions[sku].append([landed_at, None] + values)
    expected = sorted(
        ((sku, v[0], v[1], v[1] is None, *v[2:]) for sku, vs in versions.items() for v in vs), key=repr
    )
    got = sorted((tuple(r) for r in runs.catalogue_change_history(spark, data_dir(folder)).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_constraint_violations(spark, folder):
    t, d = load(spark, folder)
    out = Counter()
    tables = {"products": list(d["products"].values()), "movements": d["movements"], "dead_letters": d["dead_letters"]}
    keys = {"products": "sku", "movements": "movement_id", "dead_letters": "id"}
    required = {
        "products": ["sku", "label", "category", "unit", "min_stock", "published_at"],
        "movements": ["movement_id", "sku", "movement_type", "quantity", "occurred_at"],
        "dead_letters": ["id", "sku", "rejection_reason"],
    }
    limits = {"sku": 20, "label": 200, "category": 20, "unit": 10, "supplier_id": 50, "movement_id": 36, "movement_type": 10, "status": 20}
    for name, rows in tables.items():
        counts = Counter(r[keys[name]] for r in rows if r[keys[name]] is not None)
        for k, n in counts.items():
            if n > 1:
                out[(name, "duplicate_key", keys[name], str(k))] = n
        for r in rows:
            for c in required[name]:
                if r[c] is None:
                    out[(name, "not_null", c, None)] += 1
            for c, n in limits.items():
                if c in r and r[c] is not None and len(r[c]) > n:
                    out[(name, "too_long", c, None)] += 1
    known = set(d["products"])
    for r in d["movements"]:
        if r["sku"] is not None and r["sku"] not in known:
            out[("movements", "missing_product", "sku", r["sku"])] += 1
    got = {tuple(r)[:4]: r["n_rows"] for r in runs.constraint_violations(spark, data_dir(folder)).collect()}
    assert got == dict(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_product_lag(spark, folder):
    t, d = load(spark, folder)
    arrivals = {}
    for r in simulate.accepted_catalogue(d["catalogue_feed"]):
        arrivals[r["sku"]] = min(arrivals.get(r["sku"], r["landed_at"]), r["landed_at"])
    pending = defaultdict(list)
    for r in d["dead_letters"]:
        if r["status"] == "PENDING" and r["sku"] not in d["products"]:
            pending[r["sku"]].append(r)
    expected = []
    for sku, rows in pending.items():
        if sku not in arrivals:
            continue
        occurred = [r["occurred_at"] for r in rows if r["occurred_at"] is not None]
        first = min(occurred) if occurred else None
        lag = None if first is None else (arrivals[sku] - first).total_seconds() / 86400
        expected.append((sku, first, arrivals[sku], len(rows), lag))
    got = [tuple(r) for r in runs.late_product_lag(spark, data_dir(folder)).collect()]
    norm = lambda rows: sorted(((a, b, c, n, None if x is None else round(x, 9)) for a, b, c, n, x in rows), key=repr)
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_reports(spark, folder):
    t, d = load(spark, folder)
    feed = d["movement_feed"]
    usable = [r for r in feed if not bruteforce.movement_failures(r) and len(r["movement_id"]) <= 36]
    ledger_ids = {r["movement_id"] for r in d["movements"]}
    files = Counter(r["feed_file"] for r in feed)
    n_usable = Counter(r["feed_file"] for r in usable)
    n_in = Counter(r["feed_file"] for r in usable if r["movement_id"] in ledger_ids)
    expected = sorted((f, n, n_usable[f], n_in[f]) for f, n in files.items())
    assert sorted(tuple(r) for r in runs.redelivered_feed_rows(spark, data_dir(folder)).collect()) == expected
    late = defaultdict(lambda: [0, 0])
    for r in usable:
        month = bruteforce.timestamp(r["occurred_at"]).strftime("%Y-%m")
        if month < r["landed_at"].strftime("%Y-%m"):
            late[(r["feed_file"], month)][0] += 1
            late[(r["feed_file"], month)][1] += bruteforce.integer(r["quantity"])
    expected = sorted((f, m, n, q) for (f, m), (n, q) in late.items())
    assert sorted(tuple(r) for r in runs.late_arrivals_by_month(spark, data_dir(folder)).collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_rejection_summary(spark, folder):
    t, d = load(spark, folder)
    out = Counter()
    totals = Counter()
    for r in d["catalogue_feed"]:
        totals[("catalogue", r["feed_file"])] += 1
        for f in set(bruteforce.by_version_failures(r)):
            out[("catalogue", r["feed_file"], f)] += 1
    for r in d["movement_feed"]:
        totals[("movements", r["feed_file"])] += 1
        for f in set(bruteforce.movement_failures(r)):
            out[("movements", r["feed_file"], f)] += 1
    expected = sorted((*k, n, totals[k[:2]]) for k, n in out.items())
    assert sorted(tuple(r) for r in runs.feed_rejection_summary(spark, data_dir(folder)).collect()) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_and_flags(spark, folder):
    t, d = load(spark, folder)
    valid = [r for r in d["movement_feed"] if not bruteforce.movement_failures(r)]
    routes = Counter("accepted" if r["sku"] in d["products"] else "unknown_sku" for r in valid)
    got = Counter(r["route"] for r in runs.route_movements(spark, data_dir(folder)).collect())
    assert got == routes
    flags = {r["sku"]: int(r["sku"] in d["products"]) for r in valid}
    assert {r["sku"]: r["sku_exists"] for r in runs.sku_exists_flag(spark, data_dir(folder)).collect()} == flags


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_bounds(spark, folder):
    t, d = load(spark, folder)
    months = defaultdict(list)
    for r in d["movements"]:
        months[r["occurred_at"].strftime("%Y-%m")].append(r["sku"])
    for r in runs.approx_active_skus_by_month(spark, data_dir(folder)).collect():
        exact = len(set(months[r["month"]]))
        assert r["n_rows"] == len(months[r["month"]])
        assert abs(r["approx_skus"] - exact) <= 0.05 * exact
    by_type = defaultdict(list)
    for r in d["movements"]:
        by_type[r["movement_type"]].append(r["quantity"])
    for r in runs.approx_quantity_percentiles(spark, data_dir(folder)).collect():
        q = by_type[r["movement_type"]]
        assert r["n_rows"] == len(q)
        for f, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in q
            assert sum(x < v for x in q) / len(q) <= f + 0.01
            assert sum(x <= v for x in q) / len(q) >= f - 0.01
