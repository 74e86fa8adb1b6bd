"""The exported risk list reads back unchanged, with display headers, in list order."""

from __future__ import annotations

import os

from churnwise.plans import reports


def test_export_round_trip(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    rows = reports.risk_list_export(spark, sf0001, store=store).collect()
    folder = reports.risk_list_path(spark, store).replace("file:", "")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, files[0])))
    assert back.columns == ["ID", "Name", "Industry", "Plan", "Churn Prob", "Risk", "Churned",
                            "Tenure", "Avg MRR", "Tickets", "Usage Mins"]
    got = back.collect()
    by_id = {r["id"]: r for r in rows}
    assert [r["ID"] for r in got] == sorted(by_id, key=lambda i: (-by_id[i]["churn_prob"], i))
    for r in got:
        assert r["Name"] == by_id[r["ID"]]["name"]
