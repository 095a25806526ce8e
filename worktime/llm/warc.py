"""WARC archives in which repeated payloads are stored once.

A crawl meets the same payload at many addresses.  Of records with equal
payloads one stays a ``response``; the others become ``revisit`` records,
which carry headers only and refer to it.  Revisits are found by shuffling
headers by payload digest.  Payloads are shuffled once, to write each distinct
one a single time; copies within a task are merged before that.

Archives are text files whose records start with a line naming the archive's
id (``WARC-Warcinfo-ID``).  The id is drawn anew for each archive, so no payload
can hold that line, and readers can split files anywhere between records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.sources.workspace import new_run_dir

_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BLANK = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    chunks = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*chunks), _HEX32, _BASE32)


def _page_order(page_id: Column, url: Column) -> Column:
    """Orders pages by id, NULL last, then by address."""
    return F.struct(page_id.isNull().alias("no_id"), page_id.alias("page_id"), url.isNull().alias("no_url"), url.alias("url"))


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One record per page: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    ``html`` is the payload in UTF-8, NULL counting as empty.  Of payloads of at
    least ``min_bytes`` bytes that are equal, the page with the smallest id is
    the response (a NULL id comes last, equal ids go by address) and the rest
    are revisits without a payload.  Of fully equal rows one is the response.
    Smaller payloads are always responses.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    size = F.octet_length(html).cast("long")
    all_pages = pages.select("page_id", "url", html.alias("payload"), size.alias("payload_bytes"), payload_digest(html.cast("binary")).alias("payload_digest"))
    large = all_pages.where(F.col("payload_bytes") >= min_bytes)
    me = _page_order(F.col("page_id"), F.col("url"))
    group = ["payload_digest", "payload_bytes"]

    first = large.groupBy(*group).agg(F.min(me).alias("first"), F.any_value("payload").alias("payload"))
    responses = first.select("first.page_id", "first.url", *group, F.lit(None).cast("long").alias("refers_to"), "payload")

    # Headers only: how often each page occurs with a payload, less the one response.
    headers = large.groupBy(*group, "page_id", "url").agg(F.count(F.lit(1)).alias("n"))
    originals = large.groupBy(*group).agg(F.min(me).alias("first"))
    times = F.col("n") - (me == F.col("first")).cast("long")
    revisits = (
        headers.join(originals, group)
        .withColumn("times", times)
        .where("times > 0")
        .select("page_id", "url", *group, F.col("first.page_id").alias("refers_to"), F.explode(F.sequence(F.lit(1), "times")))
        .drop("col")
        .withColumn("payload", F.lit(None).cast("string"))
    )
    small = all_pages.where(F.col("payload_bytes") < min_bytes).select(
        "page_id", "url", *group, F.lit(None).cast("long").alias("refers_to"), "payload"
    )
    typed = [
        part.withColumn("record_type", F.lit(kind))
        for part, kind in ((responses, "response"), (revisits, "revisit"), (small, "response"))
    ]
    return typed[0].unionByName(typed[1]).unionByName(typed[2])


def _header(name: str, value: Column) -> Column:
    """One header line; nothing for a NULL value.  Line breaks in a value are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _first_line(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def _record_id(archive_id: str, page_id: Column) -> Column:
    return F.concat(F.lit(f"<urn:page:{archive_id}:"), page_id.cast("string"), F.lit(">"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as ``resolve_revisits`` returns them to archive files under ``path``, with fresh headers."""
    archive_id = str(uuid.uuid4())
    block = F.coalesce("payload", F.lit(""))
    revisit = F.col("record_type") == "revisit"
    head = F.concat(
        F.lit(_first_line(archive_id)),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _record_id(archive_id, F.col("page_id"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Payload-Length", F.col("payload_bytes")),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Refers-To", F.when(revisit, _record_id(archive_id, F.col("refers_to")))),
        _header("Content-Length", F.octet_length(block)),
    )
    # The line separator ends every record with the two line breaks the format asks for.
    records.select(F.concat(head, F.lit("\r\n"), block).alias("value")).write.option("lineSep", _BLANK).option(
        "compression", compression
    ).text(path)


def _archive_id(spark: SparkSession, path: str) -> str | None:
    lines = spark.read.option("lineSep", "\r\n").text(path).where(F.col("value").startswith("WARC-Warcinfo-ID: <urn:uuid:")).first()
    return lines[0].split("urn:uuid:")[1].rstrip(">") if lines else None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives written by ``write_warc``: page_id, url, payload_bytes, payload_digest,
    record_type, refers_to (the response's page) and payload (NULL for revisits)."""
    archive_id = _archive_id(spark, path)
    source = spark.read.option("lineSep", _first_line(archive_id) if archive_id else "\n").text(path)
    records = source.where(F.col("value") != "")
    head = F.substring_index("value", _BLANK, 1)

    def field(name: str) -> Column:
        found = F.regexp_extract(F.concat(F.lit("\r\n"), head, F.lit("\r\n")), rf"\r\n{name}: ([^\r]*)\r\n", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract(F.coalesce(field(name), F.lit("")), r":(-?[0-9]+)>$", 1)

    rest = F.substring(F.col("value"), F.length(head) + len(_BLANK) + 1, F.length("value"))
    return records.select(
        F.when(page("WARC-Record-ID") != "", page("WARC-Record-ID")).cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.when(page("WARC-Refers-To") != "", page("WARC-Refers-To")).cast("long").alias("refers_to"),
        F.when(field("WARC-Type") == "response", F.left(rest, F.length(rest) - len(_BLANK))).alias("payload"),
    )


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive the pages with repeated payloads stored once, and return every record's headers from the archives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits; for responses they are computed from the payload that was read back.
    """
    path = new_run_dir(spark, "warc")
    write_warc(resolve_revisits(pages), path)
    records = read_warc(spark, path)
    stored = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, payload_digest(F.col("payload").cast("binary"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
