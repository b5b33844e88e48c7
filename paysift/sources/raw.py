"""Readers for the raw sources: typed tables from Parquet or CSV files.

A raw source is either a table whose text columns still hold the source
text (Parquet), or a CSV file with a header row. Both are bound by position
to the declared schema and typed by the same rules, so a CSV export and a
Parquet landing copy of the same data stage to the same rows.

Typing rules: a text value declared integer must be an optional sign and
digits (white space allowed) and fit the type, else NULL; text declared
timestamp goes through `try_cast`; text declared text is kept byte for byte.
Rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.functions.parsing import integer_text
from paysift.sources import documents, label_files, schemas

# Hidden column that carries each row's position in the source:
# (file path, block start, row position). Ordering by it gives source order.
SOURCE_ORDER = "_source_order"

_INTEGRAL = {"int", "bigint", "smallint", "tinyint"}


def _convert(c: Column, source_type: T.DataType, target: str) -> Column:
    if isinstance(source_type, T.StringType):
        if target in _INTEGRAL:
            return integer_text(c, target)
        if target == "string":
            return c
        return c.try_cast(target)
    if target == "string":
        return c.cast("string")
    return c.try_cast(target)


def bind_declared(df: DataFrame, schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind the columns of `df` by position to the declared `schema`.

    Extra source columns are dropped, missing ones are NULL. Columns named
    in `keep` are carried through unchanged after the declared ones.
    """
    source_cols = [c for c in df.columns if c not in keep]
    out = []
    for i, (name, dtype) in enumerate(schemas.columns(schema)):
        if i < len(source_cols):
            src = source_cols[i]
            out.append(_convert(F.col(f"`{src}`"), df.schema[src].dataType, dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out, *[F.col(k) for k in keep])


def _all_text_schema(schema: str) -> str:
    return ", ".join(f"{n} string" for n in schemas.names(schema))


def read_raw(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
             with_source_order: bool = False) -> DataFrame:
    """Read one raw source and type it by the declared `schema`.

    `fmt` is 'parquet' for a landing table or 'csv' for a CSV file with a
    header row, quotes doubled inside quoted fields, and empty fields for NULL.
    With `with_source_order` the result carries SOURCE_ORDER,
    a struct that sorts rows in file-path order, then file order.
    """
    if fmt == "csv":
        df = (spark.read.schema(_all_text_schema(schema))
              .option("header", True).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"').csv(path))
        df = df.select(*[F.nullif(c, F.lit("")).alias(c) for c in df.columns])  # a quoted empty field is empty, too
        position = F.monotonically_increasing_id()
    elif fmt == "parquet":
        df = spark.read.parquet(path)
        position = F.col("_metadata.row_index")
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    keep: tuple[str, ...] = ()
    if with_source_order:
        # Parquet numbers the rows of a file, whatever its splits. CSV rows keep
        # their order within a split, and splits follow their offsets. Files are
        # named below the table, so that a copied folder has the same order.
        name = path.rstrip("/").rsplit("/", 1)[-1]
        df = df.withColumn(SOURCE_ORDER, F.struct(
            F.substring_index("_metadata.file_path", f"/{name}", -1).alias("file"),
            (F.lit(0).cast("long") if fmt == "parquet" else F.col("_metadata.file_block_start")).alias("block"),
            position.alias("row")))
        keep = (SOURCE_ORDER,)
    return bind_declared(df, schema, keep)


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a document source as (doc_name, body).

    `fmt` 'parquet' reads a table of documents; 'json' reads a folder of
    JSON files whole, one document per file, named by its file name, or by
    its `doc_name=<name>` folder when the files are laid out that way.
    """
    if fmt == "parquet":
        return bind_declared(spark.read.parquet(path), schemas.DOCUMENTS)
    if fmt == "json":
        files = spark.read.text(path, wholetext=True)
        name = (F.col("doc_name").cast("string") if "doc_name" in files.columns
                else F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))
        return files.select(name.alias("doc_name"), F.col("value").alias("body"))
    raise ValueError(f"unsupported document format: {fmt}")


def table_path(root: str, raw_name: str) -> str:
    """Path of a raw table in a raw folder: <root>/<name>.parquet."""
    return f"{root.rstrip('/')}/{raw_name}.parquet"


def shuffle_tasks(spark: SparkSession, path: str, task_bytes: int = 8 << 20) -> int | None:
    """How many tasks should share the rows stored at `path`, or None if as many as the session has anyway are enough.

    A task's memory stays the same however large the table is. Spark merges the partitions of
    a shuffle until they are large or as few as the cores, unless their number is given.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 0) // task_bytes)
    enough = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return tasks if tasks > enough else None


class RawTables:
    """The five raw sources of one raw folder, typed as staged tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def users(self) -> DataFrame:
        return read_raw(self.spark, table_path(self.root, "bank_users"), schemas.USERS)

    def cards(self) -> DataFrame:
        return read_raw(self.spark, table_path(self.root, "cards"), schemas.CARDS)

    def transactions(self, with_source_order: bool = False) -> DataFrame:
        return read_raw(self.spark, table_path(self.root, "card_txns"), schemas.TRANSACTIONS,
                        with_source_order=with_source_order)

    def mcc_docs(self) -> DataFrame:
        return read_documents(self.spark, table_path(self.root, "mcc_docs"))

    def label_docs(self) -> DataFrame:
        return read_documents(self.spark, table_path(self.root, "fraud_label_docs"))

    def frames(self) -> dict[str, DataFrame]:
        """The five staged tables by name."""
        return {
            "mcc": documents.mcc_codes(self.mcc_docs()), "fraud_labels": documents.fraud_labels(self.label_docs()),
            "users": self.users(), "cards": self.cards(), "transaction": self.transactions(),
        }


#: File of each staged table in a folder of source files.
SOURCE_FILES = {
    "mcc": "mcc_codes.json", "fraud_labels": "train_fraud_labels.json",
    "users": "users_data.csv", "cards": "cards_data.csv", "transaction": "transactions_data.csv",
}


def source_file_frames(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five staged tables from three CSV and two JSON files in `folder`, named as in SOURCE_FILES.

    A missing file, an invalid label file or one without labels fails here, an
    invalid category file once it is staged.
    """
    paths = {name: f"{folder.rstrip('/')}/{file}" for name, file in SOURCE_FILES.items()}
    tables = {name: read_raw(spark, paths[name], schemas.SOURCES[name].schema, fmt="csv") for name in ("users", "cards", "transaction")}
    codes = documents.mcc_codes(read_documents(spark, paths["mcc"], fmt="json"))
    return {"mcc": codes, "fraud_labels": label_files.fraud_labels(spark, paths["fraud_labels"]), **tables}
