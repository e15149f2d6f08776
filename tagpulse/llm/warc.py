"""WARC archives in which equal payloads are stored once."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.common import arrow_column
from tagpulse.session import ship_with_functions

END = "\r\n\r\n"
VERSION = "WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opening(archive: str) -> str:
    """First lines of every record. No payload can hold them, as ``archive`` is drawn when writing starts."""
    return f"{VERSION}1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``digest`` and ``original`` of every page that repeats another's payload.

    Only headers are shuffled: each digest of a payload of ``min_bytes`` or more
    finds its largest page id, and the other pages with it refer to that one.
    Pages without an id never repeat or serve as originals.
    """
    headers = pages.select("page_id", "digest").where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
    return (headers.join(originals.where("least < original").drop("least"), "digest")
                   .where("page_id < original").distinct())


def _lines(fields: list[tuple[str, Column]]) -> Column:
    """Header lines; a field without a value has none."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields])


def _record(archive: str, written: str) -> Column:
    repeats = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes"),
                    F.lit(END))
    block = F.concat(http, F.when(repeats, "").otherwise(F.col("payload")))
    own = F.concat(F.lit(f"{archive}#"), F.col("page_id"))
    fields = [("WARC-Type", F.when(repeats, "revisit").otherwise("response")),
              ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.coalesce(own, F.uuid()), F.lit(">"))),
              ("WARC-Refers-To", F.concat(F.lit(f"<urn:uuid:{archive}#"), F.col("original"), F.lit(">"))),
              ("WARC-Profile", F.when(repeats, PROFILE)),
              ("WARC-Target-URI", F.translate("url", "\r\n", "")),
              ("WARC-Date", F.lit(written)),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
              ("Content-Type", F.lit("application/http; msgtype=response")),
              ("Content-Length", F.octet_length(block))]
    return F.concat(F.lit(_opening(archive)), _lines(fields), F.lit(END), block)


def _about(archive: str, written: str) -> str:
    """The record that describes the archive, to which all others refer."""
    block = "format: WARC File Format 1.1\r\n"
    return (f"{VERSION}1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nWARC-Date: {written}\r\n"
            f"Content-Type: application/warc-fields\r\nContent-Length: {len(block)}{END}{block}")


def gzip_member(record: bytes) -> bytes:
    """``record`` as a gzip member of its own, always ending in a zero byte.

    A member ends in its length, whose last byte is zero below 16 MiB. A longer
    record is followed by an empty member, which adds nothing when read.
    """
    member = zlib.compress(record, wbits=31)
    return member if member.endswith(b"\0") else member + zlib.compress(b"", wbits=31)


def _members() -> Column:
    @arrow_column("binary")
    def members(records: pa.Array) -> pa.Array:
        return pa.array([gzip_member(record.as_py())[:-1] for record in records], pa.binary())
    return members(F.concat("value", F.lit(END)).cast("binary"))


def _name_files(spark: SparkSession, folder: str, ending: str) -> None:
    """Give the files that were just written to ``folder`` the ending by which readers know them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def name(status) -> None:
        old = status.getPath().toString()
        if old.endswith(".txt") and not files.rename(path(old), path(old.removesuffix(".txt") + ending)):
            raise OSError(f"could not rename {old}")
    with ThreadPoolExecutor(32) as pool:
        list(pool.map(name, files.listStatus(path(folder))))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000, compression: str = "gzip", page_id: str = "page_id", url: str = "url",
                   html: str = "html") -> str:
    """Write a WARC record per row of ``pages`` to the new ``folder``; returns the archive's id.

    Pages whose payload of ``min_bytes`` or more also belongs to a page with a
    larger id become revisit records without it. Null pages have an empty payload
    and null urls no target.

    With ``compression="gzip"`` each record is a gzip member of its own, as readers
    of ``.warc.gz`` files expect that jump to single records; with ``"none"``
    several tasks can read one file. Spark's text writer ends each row with what
    every record ends in, the last byte of a member or two blank lines, so the
    files can be on any file system that Spark writes to.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"compression must be gzip or none, not {compression}")
    spark = pages.sparkSession
    archive, written = str(uuid.uuid4()), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).cast("bigint").alias("bytes"))
    revisits = resolve_revisits(rows, min_bytes)
    records = rows.join(revisits, ["page_id", "digest"], "left").select(_record(archive, written).alias("value"))
    records = spark.range(1, numPartitions=1).select(F.lit(_about(archive, written)).alias("value")).union(records)
    if compression == "gzip":
        records.select(_members().cast("string").alias("value")).write.options(lineSep="\0", compression="none").text(folder)
    else:
        records.write.options(lineSep=END, compression="none").text(folder)
    _name_files(spark, folder, ".warc.gz" if compression == "gzip" else ".warc")
    return archive


def whole_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a WARC file that was cut at every ``WARC/1.``, also within payloads.

    A record takes further pieces until it has the length that its header names.
    What isn't a record, or ends before its length, is left out.
    """
    taken, missing = [], 0
    for piece in pieces:
        if missing > 0:
            taken.append(VERSION.encode() + piece)
            missing -= len(taken[-1])
        else:
            head, blank, block = piece.partition(END.encode())
            size = re.search(rb"\r\nContent-Length:[ \t]*(\d+)", head, re.IGNORECASE)
            if not blank or size is None:
                continue
            taken, missing = [piece], int(size[1]) - len(block)
        if missing <= 0:
            yield b"".join(taken)


def _foreign_records(spark: SparkSession, folder: str) -> DataFrame:
    ship_with_functions()

    def glue(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file.as_py(), piece.as_py()) for batch in batches for file, piece in zip(*batch.columns))
        for _, of_file in groupby(pieces, itemgetter(0)):
            for record in whole_records(piece for _, piece in of_file):
                yield pa.record_batch([pa.array([record], pa.binary())], ["record"])
    pieces = spark.read.options(lineSep=VERSION, pathGlobFilter="*.gz").text(folder)
    return pieces.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(glue, "record binary")


def read_archives(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """The response and revisit records of the archives in ``folder``.

    With the id ``archive`` that ``write_archives`` gave, files are cut at the
    records' opening lines, so a task holds one record at a time. The blank lines
    before them are not part of the cut: records can end in more of them, and a
    text reader misses a separator that begins within another's failed match at
    the end of its buffer. Without an id, the ``.gz`` files of any tool are read,
    each by one task from its start, as only the lengths in their headers tell
    where records end.

    Returns ``page_id`` and ``refers_to`` (null in other tools' archives), ``url``,
    ``record_type``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest``; for responses the last two are worked out from the payload as read.
    """
    if archive is None:
        text = _foreign_records(spark, folder)
    else:
        text = spark.read.option("lineSep", _opening(archive)).text(folder).select(F.col("value").cast("binary").alias("record"))

    def head(column: str) -> Column:
        return F.substring_index(F.col(column).cast("string"), END, 1)

    def rest(column: str, of: str) -> Column:
        return F.expr(f"substring({column}, octet_length({of}) + 5)")

    def field(name: str, of: str = "head") -> Column:
        return F.nullif(F.regexp_extract(of, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(field(name), r"#(-?\d+)>", 1), F.lit("")).cast("bigint")

    # a file begins with an opening, so its first piece is empty
    parts = (text.withColumn("head", head("record")).withColumn("record_type", field("WARC-Type"))
                 .where("record_type IN ('response', 'revisit')")
                 .withColumn("block", F.substring(rest("record", "head"), F.lit(1), field("Content-Length").cast("int")))
                 .withColumn("http", head("block")))
    read = parts.select(page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"), "record_type",
                        page("WARC-Refers-To").alias("refers_to"), field("Content-Length", "http").cast("bigint").alias("size"),
                        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                        rest("block", "http").alias("payload"))
    stored = F.col("record_type") == "response"
    return read.select("page_id", "url", "record_type", "refers_to", F.when(stored, F.col("payload").cast("string")).alias("payload"),
                       F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("size")).alias("payload_bytes"),
                       F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"))
