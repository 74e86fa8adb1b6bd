"""CSV exports round-trip to the same cleaned tables; unparsable values fail."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnwise.sources.csv import read_clean_csv, read_csv_table
from churnwise.sources.raw import read_clean


def write_csv(df, path):
    (df.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


@pytest.mark.parametrize("table", ["accounts", "subscriptions", "support_tickets",
                                   "churn_events"])
def test_round_trip(spark, sf001, scratch_dir, table):
    src = read_clean(spark, sf001, table)
    raw = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    path = os.path.join(scratch_dir, table)
    write_csv(raw, path)
    back = read_clean_csv(spark, path, table)
    assert back.schema == src.schema
    # text cells: CSV cannot tell an empty string from a null one
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string"
            else F.col(c) for c, t in src.dtypes]
    a, b = src.select(*norm), back.select(*norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_usage_positions_and_dedup(spark, scratch_dir):
    # made-up export lines: U1 is delivered twice, the first copy wins
    path = os.path.join(scratch_dir, "usage")
    os.makedirs(path)
    with open(os.path.join(path, "usage_20240101_01.csv"), "w") as fh:
        fh.write("usage_id,subscription_id,usage_date,feature_name,usage_count,"
                 "usage_duration_secs,error_count,is_beta_feature\n"
                 "U1,S1,2024-01-01,f1,1,60,0,false\n"
                 "U2,S1,2024-01-01,f2,2,,0,TRUE\n"
                 "U1,S1,2024-01-02,f3,9,99,9,true\n")
    rows = {r["usage_id"]: r for r in read_clean_csv(spark, path, "feature_usage").collect()}
    assert rows["U1"]["feature_name"] == "f1" and rows["U1"]["source_line"] == 2
    assert rows["U2"]["usage_duration_secs"] is None and rows["U2"]["is_beta_feature"] is True
    assert rows["U1"]["source_file"] == "usage_20240101_01.csv"


def test_unparsable_number_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "acc")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w") as fh:
        fh.write("account_id,account_name,industry,country,signup_date,referral_source,"
                 "plan_tier,seats,is_trial,churn_flag\nA1,x,FinTech,US,2024-01-01,ads,Pro,"
                 "ten,false,false\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "accounts").collect()
