"""Small builders for hand-written test tables."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from churnwise.sources.schemas import RAW_SCHEMAS


def csv_table(spark, table: str, text: str):
    """A raw table from CSV text; empty fields are null, types follow the schema."""
    schema = RAW_SCHEMAS[table]
    rows = list(csv.DictReader(io.StringIO(text.strip())))
    data = [{k: (v if v != "" else None) for k, v in r.items()} for r in rows]
    cols = list(rows[0].keys()) if rows else [f.name for f in schema]
    as_text = spark.createDataFrame(
        [tuple(r.get(c) for c in cols) for r in data] or [], ", ".join(f"`{c}` string" for c in cols))
    out = []
    for field in schema:
        if field.name in cols:
            out.append(F.col(field.name).try_cast(field.dataType).alias(field.name)
                       if field.dataType.simpleString() != "string" else F.col(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return as_text.select(*out)
