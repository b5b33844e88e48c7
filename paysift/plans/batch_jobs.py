"""Batch jobs that write: staging, marts, the daily refresh and exports.

Every write replaces its previous output (`mode("overwrite")`), so a rerun
over the same input yields the same tables. Jobs return small report
DataFrames (one row per table written) built from counts read back from
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeparts import utc_month_number, utc_year
from paysift.operators import cleaning, marts
from paysift.operators.quality import mask_cards
from paysift.sources import label_files, schemas
from paysift.sources.raw import bind_declared, source_file_frames, table_path

# Mart names as published, in publishing order.
MART_NAMES = ("retire_insights", "low_credit_score_x_high_income", "total_spent_sex_mcc",
              "age_insights", "user_level_risk")

# Staged table names, in staging order: documents first, since a malformed
# document fails the run before any customer, card or payment table is replaced.
STAGED_NAMES = ("mcc", "fraud_labels", "users", "cards", "transaction")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False, exclude: tuple[str, ...] = (), compression: str | None = None) -> None:
    """Write Parquet, replacing the previous table (or only its touched partitions).

    Columns named in `exclude` (for example secrets or addresses) are left out.
    """
    writer = df.drop(*exclude).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, compression=compression)


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def stage_tables(spark: SparkSession, frames: dict[str, DataFrame], staging_root: str) -> DataFrame:
    """Stage all five sources; (table_name, row_count) read back from staging."""
    for name in STAGED_NAMES:
        write_table(frames[name], f"{staging_root}/{name}")
    rows = [(name, spark.read.parquet(f"{staging_root}/{name}").count()) for name in STAGED_NAMES]
    return _counts(spark, rows, "table_name string, row_count bigint")


def stage_label_file(spark: SparkSession, label_file: str, path: str) -> DataFrame:
    """Stage the fraud labels of one JSON file of any size; an invalid file fails before the old table is replaced."""
    write_table(label_files.fraud_labels(spark, label_file), path)
    return spark.read.parquet(path)


def read_staging(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    """All five staged tables; a missing one fails here, before any mart is written."""
    return {name: spark.read.parquet(f"{staging_root}/{name}") for name in STAGED_NAMES}


def mart_frames(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five marts and the risk summary from staged tables."""
    users = cleaning.clean_users(staged["users"])
    txns = cleaning.clean_transactions(staged["transaction"])
    codes = cleaning.code_values(staged["mcc"])
    risk = marts.user_level_risk(users)
    return {
        "retire_insights": marts.retire_insights(users),
        "low_credit_score_x_high_income": marts.low_credit_high_income(users),
        "total_spent_sex_mcc": marts.total_spent_by_category_gender(txns, codes, users),
        "age_insights": marts.age_insights(users),
        "user_level_risk": risk,
        "risk_summary": marts.risk_summary(risk),
    }


def build_marts(spark: SparkSession, staging_root: str, mart_root: str) -> tuple[DataFrame, DataFrame]:
    """Publish the five marts; return ((mart, row_count) report, risk summary)."""
    frames = mart_frames(read_staging(spark, staging_root))
    rows = []
    for name in MART_NAMES:
        write_table(frames[name], f"{mart_root}/{name}")
        rows.append((name, spark.read.parquet(f"{mart_root}/{name}").count()))
    summary = frames["risk_summary"]
    rows.append(("risk_summary", summary.count()))
    return _counts(spark, rows, "mart string, row_count bigint"), summary


def refresh(spark: SparkSession, frames: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Stage everything, then build the marts only if staging succeeded.

    A failure in staging raises before any mart is written. Both steps
    overwrite, so rerunning from the start after a stop gives the same tables.
    """
    staged = stage_tables(spark, frames, f"{out_root}/staging").collect()
    built, _ = build_marts(spark, f"{out_root}/staging", f"{out_root}/marts")
    rows = [("staging", r["table_name"], r["row_count"]) for r in staged]
    rows += [("mart", r["mart"], r["row_count"]) for r in built.collect() if r["mart"] != "risk_summary"]
    return _counts(spark, rows, "layer string, name string, row_count bigint")


def refresh_from_files(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """`refresh` over three CSV and two JSON files; the report also counts the NULLs of each table written.

    A missing file fails before anything is written.
    """
    report = refresh(spark, source_file_frames(spark, folder), out_root)
    nulls = []
    for row in report.collect():
        table = spark.read.parquet(f"{out_root}/{'marts' if row['layer'] == 'mart' else 'staging'}/{row['name']}")
        missing = sum((F.count_if(F.col(c).isNull()) for c in table.columns), F.lit(0))
        nulls.append((*row, table.agg(missing).first()[0]))
    return _counts(spark, nulls, "layer string, name string, row_count bigint, null_values bigint")


def publish_marts_to_warehouse(spark: SparkSession, frames: dict[str, DataFrame], database: str,
                               location: str) -> DataFrame:
    """Replace each mart's SQL table in `database` (stored at `location`); report
    (name, row_count) read back through the catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for name in MART_NAMES:
        table = f"{database}.{name}"
        # With its own path, a table can be replaced by a session whose catalog doesn't know it.
        frames[name].write.mode("overwrite").format("parquet").option("path", f"{location}/{name}").saveAsTable(table)
        rows.append((name, spark.table(table).count()))
    return _counts(spark, rows, "name string, row_count bigint")


def route_validated(spark: SparkSession, flagged: DataFrame, path: str) -> DataFrame:
    """Write every checked payment once, partitioned by validity.

    `<path>/is_valid=true` is the clean payment table and `<path>/is_valid=false`
    the quarantine, whose rows keep their reasons (clean rows store none).
    One pass over the input writes both, and both exist even if one has no rows.
    """
    stored = flagged.withColumn("reasons", F.when(~F.col("is_valid"), F.col("reasons")))
    # With a file open for each side, a task needn't sort its rows by side first.
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(open_files)
    spark.conf.set(open_files, 2)
    try:
        write_table(stored, path, partition_by=["is_valid"])
    finally:
        spark.conf.set(open_files, before)
    nothing = spark.createDataFrame([], stored.drop("is_valid").schema)
    for side in ("true", "false"):
        nothing.write.mode("append").parquet(f"{path}/is_valid={side}")
    return spark.read.parquet(path)


def export_masked_cards(spark: SparkSession, raw_root: str, path: str) -> DataFrame:
    """Write the masked card table; card numbers are read as text so no digit is lost."""
    cards = bind_declared(spark.read.parquet(table_path(raw_root, "cards")), schemas.lossless(schemas.CARDS))
    write_table(mask_cards(cards), path)
    return spark.read.parquet(path)


def export_partitioned_payments(spark: SparkSession, txns: DataFrame, path: str) -> DataFrame:
    """Write payments partitioned by UTC year and month, replacing only the
    partitions present; return (year, month, rows) of those partitions."""
    parted = txns.withColumns({"year": utc_year(F.col("date")), "month": utc_month_number(F.col("date"))})
    write_table(parted, path, partition_by=["year", "month"], dynamic=True)
    present = parted.select("year", "month").distinct()
    written = spark.read.parquet(path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    report = (written.join(present, [written["year"].eqNullSafe(present["year"]),
                                     written["month"].eqNullSafe(present["month"])], "left_semi")
              .select(F.col("year").cast("int"), F.col("month").cast("int"), "rows"))
    # One row per month of the time span; kept so a later rewrite cannot change it.
    return report.checkpoint()
