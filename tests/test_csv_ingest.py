"""CSV exports load by column name; a faulty export leaves the stored tables alone."""

from __future__ import annotations

import os

import pytest

from churnwise.plans import tables
from churnwise.sources.schemas import LOAD_ORDER, RAW_SCHEMAS

NAME = ' Müller, "Söhne"\r\n& Co '


def write(folder, table, header, *lines):
    os.makedirs(os.path.join(folder, table), exist_ok=True)
    with open(os.path.join(folder, table, "part.csv"), "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([",".join(header), *lines]) + "\n")


@pytest.fixture()
def exports(scratch_dir):
    # made-up rows; columns stand in reverse order
    folder = os.path.join(scratch_dir, "exports")
    for table in LOAD_ORDER:
        write(folder, table, RAW_SCHEMAS[table].names[::-1])
    quoted = '"' + NAME.replace('"', '""') + '"'
    write(folder, "accounts", RAW_SCHEMAS["accounts"].names[::-1],
          f"false,TRUE,7,Pro,,2024-02-29,DE,,{quoted},A1", ",,,,,,,,,A2")
    write(folder, "feature_usage", RAW_SCHEMAS["feature_usage"].names[::-1],
          "3,u.csv,,0,60,1,late,2024-01-02,S1,U1", "2,u.csv,,0,60,1,early,2024-01-01,S1,U1")
    return folder


def test_loads_by_name_and_reports_contents(spark, exports, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    report = {(r[0], r[1]): tuple(r)[2:] for r in tables.ingest_csv_exports(spark, exports, store).collect()}
    assert len(report) == sum(len(RAW_SCHEMAS[t]) for t in LOAD_ORDER)
    assert report["accounts", "account_id"] == (2, 0, 2) and report["accounts", "seats"] == (2, 1, 1)
    assert report["feature_usage", "usage_id"] == (1, 0, 1) and report["churn_events", "account_id"] == (0, 0, 0)
    first = spark.read.parquet(tables.stored_table_path(store, "accounts")).where("account_id = 'A1'").first()
    assert (first["account_name"], first["seats"], first["is_trial"], str(first["signup_date"])) == (NAME, 7, True, "2024-02-29")
    assert spark.read.parquet(tables.stored_table_path(store, "feature_usage")).first()["feature_name"] == "early"
    assert not os.listdir(os.path.join(store, "incoming"))


@pytest.mark.parametrize("header, line", [
    (["churn_event_id", "account_id"], "E1,A1"),
    ([*RAW_SCHEMAS["churn_events"].names, "account_id"], "E1,A1,,,,,,,,A2"),
    (RAW_SCHEMAS["churn_events"].names, "E1,A1,2024-02-30,,,,,,"),
    (RAW_SCHEMAS["churn_events"].names, "E1,A1,,,much,,,,")])
def test_faulty_export_changes_nothing(spark, exports, scratch_dir, header, line):
    store = os.path.join(scratch_dir, "store")
    path = tables.stored_table_path(store, "accounts")
    spark.range(3).write.parquet(path)
    write(exports, "churn_events", header, line)
    with pytest.raises(Exception):
        tables.ingest_csv_exports(spark, exports, store)
    assert spark.read.parquet(path).count() == 3
