"""WARC archives: written from pages, split into one gzip member per record, and read back.

Spark's text writer compresses each file as one gzip stream, so a single record
can't be read without inflating all before it. `normalise` inflates each file
once as a stream, writes every record as a gzip member of its own and puts a
sidecar index beside the archive: one line per record with offset, length,
type and id. Readers can then seek to any record.

Folders are reached through pyarrow's file systems; local paths and `file:`,
`hdfs:`, `s3:` and `gs:` addresses work.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.lineage import saved
from paysift.session import checkpoint_root

END = "\r\n\r\n"
INDEX = ".idx"
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def archive_records(pages: DataFrame, captured: str, least_bytes: int) -> DataFrame:
    """One WARC record per row of `pages(page_id, url, html)`, as text.

    Of pages with equal html of at least `least_bytes` bytes, the one with the
    largest page_id keeps its payload; the others become revisits of it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
    )
    repeated = (
        rows.where(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    )
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def page(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"),
        F.lit(END), F.when(revisit, "").otherwise(F.col("payload")),
    )
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page("page_id")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), page("original"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http").cast("string")),
    )
    return rows.withColumn("http", http).select(F.concat(header, F.lit(END), F.col("http")).alias("value"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _inflated(stream, most: int = 1 << 22) -> Iterator[bytes]:
    """The contents of a gzip file of one or many members, in pieces of up to `most` bytes however well they compress."""
    inflate = zlib.decompressobj(31)
    while data := stream.read(1 << 20):
        while data:
            yield inflate.decompress(data, most)
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(31)
            else:
                data = inflate.unconsumed_tail
    while rest := inflate.decompress(b"", most):  # all was read, but the last piece was full
        yield rest


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their final blank lines, from a stream of WARC text."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) > need:
            if not need:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                need = head + 4 + int(re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", held[: head + 2])[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*([^\r\n]*)", head)
    return found and found[1]


def normalise(spark: SparkSession, source: str, target: str, level: int = 4) -> DataFrame:
    """Rewrites every .gz file of folder `source` in `target`; (archive, records) for each, once all are written."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _open(target)
        files.create_dir(folder, recursive=True)
        for path in (path for batch in batches for path in batch["path"]):
            origin, name = _open(path)
            archive = f"{folder}/{re.sub(r'(\.warc|\.txt)?\.gz$', '', name.rsplit('/', 1)[-1])}.warc.gz"
            own = f".{TaskContext.get().taskAttemptId()}"  # other attempts of this task may be writing too
            offset, lines = 0, []
            with origin.open_input_stream(name, compression=None) as stream, files.open_output_stream(archive + own, compression=None) as out:
                for record in split_records(_inflated(stream)):
                    squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
                    member = squeeze.compress(record) + squeeze.flush()
                    head = record[: record.find(b"\r\n\r\n")]
                    lines.append(b"%d %d %s %s\n" % (offset, len(member), _field(head, b"WARC-Type"), _field(head, b"WARC-Record-ID")))
                    offset += out.write(member) or len(member)
            with files.open_output_stream(archive + INDEX + own, compression=None) as out:
                out.write(b"".join(lines))
            files.move(archive + own, archive)
            files.move(archive + INDEX + own, archive + INDEX)
            yield pd.DataFrame({"archive": [archive], "records": [len(lines)]})

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    address = target.partition(":")[0] + ":" if ":" in target else ""
    written = found.mapInPandas(rewrite, "archive string, records long")
    return saved(written.withColumn("archive", F.concat(F.lit(address), "archive")))


def read_records(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every indexed record.

    Size and digest of a response come from its payload, which must match the
    record's own digest; those of a revisit come from its headers.
    """

    def parse(record: bytes) -> tuple:
        head, http, rest = record.split(b"\r\n\r\n", 2)
        kind, digest = _field(head, b"WARC-Type").decode(), _field(head, b"WARC-Payload-Digest").decode().removeprefix("sha1:")
        size, page, origin = int(_field(http, b"Content-Length")), _PAGE.search(head), _PAGE.search(_field(head, b"WARC-Refers-To") or b"")
        if kind == "response":
            payload = rest[:-4]
            if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record: {head!r}")
        return page and int(page[1]), size, digest, kind, origin and int(origin[1])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for address in (archive for batch in batches for archive in batch["archive"]):
            files, archive = _open(address)
            with files.open_input_stream(archive + INDEX, compression=None) as index:
                places = [tuple(map(int, line.split(b" ", 2)[:2])) for line in index.read().splitlines()]
            with files.open_input_file(archive) as members:
                for at in range(0, len(places), 1000):
                    rows = [parse(zlib.decompress(members.read_at(length, offset), 31)) for offset, length in places[at : at + 1000]]
                    yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)

    return archives.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, captured: str = "2000-01-01T00:00:00Z", least_bytes: int = 1000) -> DataFrame:
    """Archives `pages(page_id, url, html)` below the checkpoint folder; (archive, records) of each seekable file.

    Null html is empty. Each row is a record, repeated rows too; rows without a page_id have the id `none`.
    """
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    whole = f"{folder}/whole"
    archive_records(pages, captured, least_bytes).write.option("lineSep", END).text(whole, compression="gzip")
    archives = normalise(spark, whole, f"{folder}/records")
    path = spark._jvm.org.apache.hadoop.fs.Path(whole)  # written above, and no longer needed
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return archives
