"""Web archives (WARC): writing pages, and reading records back in parallel.

Tasks that start in the middle of an archive see the version line that opens a
record, but a page can hold the same line. So every line found is only a
candidate: its header tells where the next record must begin. Jumping along
these successors from the start of the file, twice as far in each round,
reaches the true records and no others; a version line inside a page stays
unreached, and its text is given back to the record around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.storage import written

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Characters that stand for themselves in a URL, the percent sign last.
IN_URLS = ":/?#[]@!$&'()+,;=~%"


def _uri(url: Column) -> Column:
    """A URL without blanks, control and non-ASCII characters: these are percent-encoded, so
    that no header line can be taken for two."""
    encoded = F.replace(F.url_encode(url), F.lit("+"), F.lit("%20"))
    for c in IN_URLS:
        encoded = F.replace(encoded, F.lit(f"%{ord(c):02X}"), F.lit(c))
    return F.when(url.rlike(r"[^\x21-\x7E]"), encoded).otherwise(url)


def write_archives(pages: DataFrame, path: str, least: int = 100, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """One record per row of ``pages`` (page_id, url, html) in archives, compressed as a whole.

    The payload is the html in UTF-8, empty for null. Among equal payloads of
    ``least`` bytes or more, the page with the smallest id is a response and
    the others are revisits, which refer to it and store no payload. Rows
    without an id are always responses, and so is every repetition of the row
    that the others refer to.
    """
    html = F.coalesce("html", F.lit(""))
    digest = pages.select("page_id", F.sha2(html, 256).alias("d"), F.octet_length(html).alias("n")).where(F.col("n") >= least)
    first = digest.groupBy("d").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digest.select("page_id", "d").join(first, "d").where("page_id <> first").select("page_id", "d", "first").distinct()
    copies = written(copies.withColumnsRenamed({"page_id": "copy", "d": "copied"}), "page-copies")

    # An id can occur with several payloads, of which only some are copies.
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("d")).join(
        copies, (F.col("page_id") == F.col("copy")) & (F.col("d") == F.col("copied")), "left")
    revisit = F.col("first").isNotNull()
    payload = F.when(revisit, "").otherwise(F.col("html"))
    header = F.concat(
        F.lit(f"{VERSION}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        _uri(F.coalesce("url", F.lit(""))),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("d"),
        F.lit("\r\nPayload-Length: "), F.octet_length("html").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(END))
    rows.select(F.concat(header, payload)).write.option("lineSep", END).text(path, compression=compression)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every version line: (file, block, at, piece), ``at``
    being the offset of the piece from the first one that starts in its block."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at = None, 0
        for batch in batches:
            offsets = []
            for file, block, size in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (file, block) != now:
                    now, at = (file, block), 0
                offsets.append(at)
                at += size + len(VERSION)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(offsets, pa.int64()), batch.column(3)], ["file", "block", "at", "piece"])

    lines = spark.read.option("lineSep", VERSION).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.octet_length("value").alias("size"), F.col("value").cast("binary").alias("piece")).mapInArrow(
        placed, "file string, block bigint, at bigint, piece binary")


def _reached(found: DataFrame) -> DataFrame:
    """The rows of ``found`` (file, offset, next) on the chain that starts with
    the first record of each file: (file, offset)."""
    jump = found.select("file", "offset", "next")
    reached = written(found.where("offset = 0").select("file", "offset"), "warc-reached")
    while True:
        ahead = reached.join(jump, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        more = ahead.join(found.select("file", "offset"), ["file", "offset"], "left_semi")
        more = written(more.join(reached, ["file", "offset"], "left_anti"), "warc-reached")
        if more.isEmpty():
            return reached
        reached = written(reached.union(more), "warc-reached")
        far = jump.select("file", F.col("offset").alias("next"), F.col("next").alias("far"))
        jump = written(jump.join(far, ["file", "next"]).select("file", "offset", F.col("far").alias("next")), "warc-jumps")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_digest, payload_bytes,
    payload) of every record of the archives under ``path``.

    ``payload`` is binary; digest and length are those that the header states
    for the full payload, also for revisits. An empty folder of archives gives
    no rows.
    """
    pieces = _pieces(spark, path)
    head = F.substring_index(F.col("piece").cast("string"), END, 1)
    named = lambda name: F.regexp_extract(head, rf"(?:^|\r\n){name}: *([^\r\n]*)", 1)
    size = F.octet_length("piece")
    stored = F.expr("try_cast(length as bigint)")
    index = pieces.select("file", "block", "at", size.alias("size"), F.octet_length(head).alias("head"), named("Content-Length").alias("length"))
    index = written(index.withColumn("full", F.col("head") + len(END) + stored), "warc-index")
    blocks = index.groupBy("file", "block").agg(F.sum(F.col("size") + len(VERSION)).alias("n"))
    order = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = blocks.select("file", "block", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base"))
    # The first piece of a file is what comes before its first version line.
    index = index.join(base, ["file", "block"]).withColumn("offset", F.col("base") + F.col("at") - len(VERSION)).where("offset >= 0")
    found = index.select("file", "block", "at", "offset", "size", "full", (F.col("offset") + len(VERSION) + F.col("full") + len(END)).alias("next"))
    found = written(found, "warc-candidates")
    true = _reached(found.where("next is not null"))

    # Most records are one piece. Those that hold a version line are put together.
    # A candidate off the chain lies inside the last record of the chain before it.
    marked = found.join(true.withColumn("real", F.lit(True)), ["file", "offset"], "left")
    record = F.struct(F.col("offset").alias("owner"), F.col("next").alias("end"), (F.col("size") < F.col("full")).alias("torn"))
    last = F.last(F.when(F.col("real"), record), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    marked = written(marked.withColumn("record", last), "warc-owners")
    false = marked.where("real is null")
    # Few records are torn; written, their table is small enough to be sent to the pieces.
    parts = written(marked.where("record.torn and offset < record.end").select("file", "block", "at", "offset", "record.owner"), "warc-parts")
    skipped = written(false.select("file", "block", "at").union(parts.select("file", "block", "at")).distinct(), "warc-skipped")
    whole = pieces.where(F.length("piece") > 0).join(skipped, ["file", "block", "at"], "left_anti").select("piece")
    joined = pieces.join(parts, ["file", "block", "at"]).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("offset", "piece"))).alias("p"))
    version = F.lit(VERSION).cast("binary")
    torn_pieces = joined.select(F.aggregate(
        F.slice("p", 2, F.greatest(F.size("p") - 1, F.lit(0))), F.col("p")[0]["piece"], lambda a, x: F.concat(a, version, x["piece"])).alias("piece"))

    records = whole.union(torn_pieces)
    number = lambda name: named(name).try_cast("bigint")
    page = lambda name: F.regexp_extract(named(name), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return records.select(
        page("WARC-Record-ID").alias("page_id"), named("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(named("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        number("Payload-Length").alias("payload_bytes"),
        F.substring("piece", F.octet_length(head) + len(END) + 1, number("Content-Length").cast("int")).alias("payload"))
