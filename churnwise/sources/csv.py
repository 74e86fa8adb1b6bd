"""Headered CSV exports of the raw churn tables, read with declared schemas.

Every column is read as text, by name, and then cast to its declared type; a date
or number that does not parse fails the load instead of becoming a silent null.
Empty text is null.  Text may hold line breaks, so each file is read by one task:
export large tables as many files.  The three columns documented as lenient
(subscription ``end_date``, ticket ``closed_at`` and ``satisfaction_score``)
are parsed leniently, and booleans accept ``true``/``false`` (any case) and
``1``/``0``, with empty text as null.

Usage exports without position columns get them here: ``source_file`` is the
file name and ``source_line`` the line in that file (header is line 1).  The
line is its row's place in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from churnwise.sources.raw import CLEANERS, WHITE_SPACE
from churnwise.sources.schemas import RAW_SCHEMAS

#: Columns whose text is parsed leniently by the cleaners, not cast strictly.
LENIENT = {("subscriptions", "end_date"), ("support_tickets", "closed_at"),
           ("support_tickets", "satisfaction_score")}
POSITION_COLUMNS = ("source_file", "source_line")


def _boolean(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return (F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))
            .when(t.isNull() | (t == ""), F.lit(None).cast("boolean"))
            .otherwise(F.raise_error(F.concat(F.lit("not a boolean: "), text))))


def _strict(text: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return F.when(text != "", text)
    if isinstance(dtype, BooleanType):
        return _boolean(text)
    value = F.btrim(text, F.lit(WHITE_SPACE))
    problem = F.raise_error(F.concat(F.lit(f"not a value of type {dtype.simpleString()}: "), text))
    return F.when(value != "", F.coalesce(value.try_cast(dtype), problem.cast(dtype)))


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from headered CSV files at ``path``, typed like the
    Parquet tables (position columns added for usage exports lacking them)."""
    schema = RAW_SCHEMAS[table]
    first = spark.read.option("escape", '"').csv(path).first()
    header = [name for name in first or () if name is not None]
    repeated = sorted({name for name in header if [n.lower() for n in header].count(name.lower()) > 1})
    if repeated:
        raise ValueError(f"{path} repeats the columns {', '.join(repeated)}")
    has_positions = all(c in header for c in POSITION_COLUMNS)
    fields = [f for f in schema if has_positions or f.name not in POSITION_COLUMNS]
    missing = [f.name for f in fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    # Columns go by name, in the order of the header; a file with another order fails the load.
    text_schema = StructType([StructField(name, StringType(), True) for name in header])
    reader = (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
              .option("multiLine", True).option("mode", "FAILFAST")
              .schema(text_schema))
    raw = reader.csv(path)
    typed = raw.select(*[
        (F.col(f.name) if (table, f.name) in LENIENT else _strict(F.col(f.name), f.dataType))
        .alias(f.name) for f in fields],
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    if table == "feature_usage" and not has_positions:
        order = Window.partitionBy("_file").orderBy("_block", "_row")
        typed = typed.withColumn("source_file", F.col("_file")).withColumn(
            "source_line", (F.row_number().over(order) + 1).cast("long"))
    return typed.select(*[f.name for f in schema])


def read_clean_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV table, typed and cleaned like its Parquet counterpart."""
    return CLEANERS[table](read_csv_table(spark, path, table))
