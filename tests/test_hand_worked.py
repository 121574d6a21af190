"""Free-versus-paid and new-versus-existing reports on rows worked out by hand (all made up)."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from connscope import schemas, vocab
from connscope.plans import connectors, models, tools


def _id(n: int) -> str:
    return f"{n:024x}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Projects 1 and 2 belong to paying organisation 101, 3 to free 102, 4 is internal."""
    root = str(tmp_path_factory.mktemp("hand_worked"))
    tool, connector = vocab.TOOLS["compass"], vocab.SPARK[0]
    uses = [(1, tool, "nodejs", 5), (2, "shop", "nodejs", 6), (3, tool, "nodejs", 7), (4, tool, "nodejs", 8)]
    rows = [dict(gid__oid=_id(p), entries__raw__application__name=a, entries__raw__driver__name=d,
                 rt=datetime(2024, 8, day), processed_date=f"2024-08-{day:02d}") for p, a, d, day in uses]
    # Project 1 has used the connector since June, project 3 starts in August.
    rows += [dict(gid__oid=_id(p), entries__raw__driver__name=connector, rt=datetime(2024, m, 3), processed_date=f"2024-0{m}-03")
             for p, m in ((1, 6), (1, 8), (3, 8))]
    tables = {
        "handshakes": (rows, schemas.HANDSHAKES),
        "projects": ([dict(group_id={"oid": _id(p)}, group_org_id={"oid": _id(o)}, group_internal_flag=i)
                      for p, o, i in ((1, 101, False), (2, 101, False), (3, 102, False), (4, 103, True))], schemas.PROJECTS),
        "billing": ([dict(usage_date=date(2024, 8, 20), org_id={"oid": _id(101)}, sku_name="X", daily_net_revenue=Decimal("5.00"))],
                    schemas.BILLING),
    }
    for name, (data, schema) in tables.items():
        full = [tuple(r.get(f.name) for f in schema) for r in data]
        spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_free_and_paying_organisations(spark, folder):
    got = tools.compass_free_paid(spark, folder).first()
    assert (got["num_paid_orgs_tool_usage"], got["num_free_orgs_tool_usage"]) == (1, 1)
    assert (got["num_paid_orgs_total"], got["num_free_orgs_total"]) == (1, 1)
    nobody = tools.vscode_free_paid(spark, folder).first()
    assert (nobody["num_paid_orgs_tool_usage"], nobody["num_free_orgs_tool_usage"], nobody["month"]) == (0, 0, None)


def test_new_and_existing_projects(spark, folder):
    got = {r["month"]: (r["new_projects"], r["existing_projects"]) for r in connectors.spark_new_vs_existing(spark, folder).collect()}
    assert got == {6: (1, 0), 8: (1, 1)}


def test_paying_is_read_from_revenue(spark, folder):
    paid = models.org_months_paid(spark, folder, date(2024, 7, 1), date(2024, 8, 1)).where("paid = 1").collect()
    assert {(r["org_id"], r["period"]) for r in paid} == {(_id(101), date(2024, 8, 1))}
