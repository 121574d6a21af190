"""The warehouse: new load dates, erasure from every table, and the month-end run."""

import pytest
from pyspark.sql import functions as F

from connscope import schemas
from connscope.plans import connectors, monthly, tools, warehouse
from connscope.session import fresh_dir
from connscope.sinks import Store
from connscope.sources import read_handshakes, table_path
from tests.compare import assert_same_rows, rows_of_spark


def _same(a, b):
    assert_same_rows(rows_of_spark(a)[1], rows_of_spark(b.select(*a.columns))[1])


def test_only_new_load_dates_are_added(spark, small_dir):
    rows, store = read_handshakes(spark, table_path(small_dir, "handshakes")), Store(fresh_dir(spark, "wh"))
    warehouse.load_new_dates(spark, rows, store, "2024-03-01")
    first = store.parts(spark)
    for _ in range(2):
        warehouse.load_new_dates(spark, rows, store, "2024-05-01")
        _same(warehouse.read_warehouse(spark, store), rows.where(F.col("processed_date") < "2024-05-01"))
    assert first.items() <= store.parts(spark).items()


# Made-up ids: 24 digits for two organisations and their projects.
ORG, OTHER, P1, P2, P3 = ("%024x" % k for k in (0xA0, 0xB0, 0xC1, 0xC2, 0xC3))


def _stored(spark):
    store, written = Store(fresh_dir(spark, "erase")), {}
    ids = [P1.upper(), f" {P1}", P1, P2, P2[:20], P3, None, P3]
    oid = lambda x: None if x is None else (x,)
    own = {
        "projects": [((P1,), (f"{ORG} ",), False), ((P2.upper(),), (ORG.upper(),), None), ((P3,), (OTHER,), False), ((None,), (ORG,), True), ((P3,), None, False)],
        "billing": [(None, oid(x), "sku", None) for x in (ORG, ORG.upper(), OTHER, None)],
        "handshake_batches": [(None, x, "7.0", []) for x in ids],
    }
    for name, (schema, partition_by, project, _) in warehouse.ORGANISATION_TABLES.items():
        rows = own.get(name)
        if rows is None:
            values = {"processed_date": "2024-01-0{}", "day": 1, "month": 2, "year": 2024, "m": 2, "y": 2024}
            rows = [tuple(x if f.name == project else v.format(1 + k // 4) if isinstance(v := values.get(f.name), str) else v for f in schema) for k, x in enumerate(ids)]
        written |= store.write(spark.createDataFrame(rows, schema), name, partition_by)
    store.commit(spark, written)
    return store


def test_an_organisation_is_erased_everywhere_in_one_step(spark, monkeypatch):
    store = _stored(spark)
    before = {n: store.read(spark, n, s[0]).count() for n, s in warehouse.ORGANISATION_TABLES.items()}
    with monkeypatch.context() as m:
        m.setattr(Store, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.erase_organisation(spark, store, ORG)
    assert {n: store.read(spark, n, s[0]).count() for n, s in warehouse.ORGANISATION_TABLES.items()} == before
    parts = store.parts(spark)
    report = {r[0]: (r[1], r[2]) for r in warehouse.erase_organisation(spark, store, f" {ORG.upper()}").collect()}
    assert report == {n: (8, 4) for n in before} | {"projects": (5, 3), "billing": (4, 2)}
    left = store.read(spark, "handshakes", schemas.HANDSHAKES)
    assert sorted(r["gid__oid"] or "" for r in left.collect()) == ["", P2[:20], P3, P3]
    # The second load date holds none of its projects, so its files stay.
    kept = ("handshakes", "processed_date=2024-01-02")
    assert store.parts(spark)[kept] == parts[kept]
    again = warehouse.erase_organisation(spark, store, ORG)
    assert {r["rows_erased"] for r in again.collect()} == {0} and again.count() == 7


def test_closing_a_month_again_logs_the_same_counts(spark, small_dir, monkeypatch):
    root = fresh_dir(spark, "close")
    warehouse.monthly_close(spark, small_dir, root, "2024-08-05")
    with monkeypatch.context() as m:  # stopped once the monthly tables are published
        m.setattr(connectors, "refresh_connector_tables", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.monthly_close(spark, small_dir, root, "2024-09-18")
    for _ in range(2):
        log = warehouse.monthly_close(spark, small_dir, root, "2024-09-18").collect()
    runs = {k: {r["table_name"]: r["rows"] for r in log if r["run"] == k} for k in (1, 2, 3)}
    assert len(log) == 39 and len(runs[1]) == 13 and runs[2] == runs[3]
    assert [str(r["as_of"]) for r in sorted(log, key=lambda r: r["run"])][::13] == ["2024-08-05", "2024-09-18", "2024-09-18"]

    usage = [monthly.monthly_usage(spark, small_dir, f"2024-0{m}-01", f"2024-0{m + 1}-01").count() for m in (7, 8)]
    assert runs[1]["drivers_monthly"] == runs[1]["drivers_latest_month"] == usage[0]
    assert (runs[2]["drivers_monthly"], runs[2]["drivers_latest_month"]) == (sum(usage), usage[1])
    assert [runs[k][name] for k in (1, 2) for name in tools.TOOL_TABLES.values()] == [1, 1, 1, 2, 2, 2]
    # Loads of the reporting day and later aren't in the warehouse yet.
    seen = read_handshakes(spark, table_path(small_dir, "handshakes")).where(F.col("processed_date") < "2024-09-18")
    _same(warehouse.read_warehouse(spark, Store(f"{root}/warehouse")), seen)
    assert runs[2]["spark_weekly"] == connectors.spark_weekly(spark, small_dir, "2024-09-18", connectors.canonical_from_flat(seen)).count()
