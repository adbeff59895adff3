"""Web archives: writing pages as WARC records and reading them back whole.

A page is a response record with the HTTP message as its block, the body in
chunked transfer framing.  A block over the segment size is split into a first
record and continuation records, which reading puts together again: grouped by
the identifier of their origin, ordered by segment number, checked against the
total length, and freed of the chunk framing.

Archives are gzipped text files for Spark, which streams them line by line, so
an archive of any size is read in bounded memory and from any store.  One task
reads an archive, so pages are dealt into archives of about even size, whatever
files they came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardsentry.session import materialize

END = b"\r\n\r\n"
HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "record_id string, record_type string, refers_to string, digest string, segment int, total long, block binary, alone boolean"
PAYLOAD = "payload binary, payload_bytes long, payload_digest string, complete boolean"


def _text(value: str | bytes) -> Column:
    return F.lit(value.decode() if isinstance(value, bytes) else value)


def _parts(data: Column, size: int) -> Column:
    """Number of parts of ``size`` bytes in ``data``."""
    return F.ceil(F.octet_length(data) / F.lit(size)).cast("int")


def _part(data: Column, n: Column, size: int) -> Column:
    """Part ``n``, from 0, of ``size`` bytes of ``data``."""
    return F.substring(data, n * F.lit(size) + F.lit(1), F.lit(size))


def chunked(body: Column, size: int) -> Column:
    """A binary body in chunked transfer framing, as a string of the same bytes."""
    def framed(n: Column) -> Column:
        part = _part(body, n, size)
        return F.concat(F.lower(F.hex(F.octet_length(part))), _text("\r\n"), part.cast("string"), _text("\r\n"))

    count = _parts(body, size)
    chunks = F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), framed))
    return F.concat(F.coalesce(F.array_join(chunks, ""), F.lit("")), _text("0\r\n\r\n"))


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: five hexadecimal digits are four of base 32."""
    digits = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, name: str, fields: dict, block: bytes) -> bytes:
    """One record as bytes; :func:`_built` is the same over columns."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **fields, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None)]
    return "\r\n".join(lines).encode() + END + block


def _built(kind: str, name: Column, fields: dict[str, Column], block: Column) -> Column:
    """A record as a string of bytes; fields without a value are left out."""
    head = {"WARC-Type": F.lit(kind), "WARC-Record-ID": F.concat(F.lit("<"), name, F.lit(">")), **fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{k}: "), v) for k, v in head.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), _text(END), block.cast("string"))


def unchunked(data: bytes) -> bytes | None:
    """The body of a chunked message, or None if its framing is broken."""
    parts, at = [], 0
    while True:
        end = data.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", data[at:end]) if end >= 0 else None
        if not size:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(parts)
        part = data[end + 2 : end + 2 + length]
        if len(part) < length or data[end + 2 + length : end + 4 + length] != b"\r\n":
            return None
        parts.append(part)
        at = end + 4 + length


def _page_records(segment_bytes: int) -> Column:
    """The records of a page with ``name, url, size, sha1, refers_to, block``: a revisit, or a response in one or more segments."""
    date = {"WARC-Date": F.lit("1970-01-01T00:00:00Z")}
    fields = date | {
        "WARC-Target-URI": F.regexp_replace(F.when(F.col("url") != "", F.col("url")), r"(?U)[\s\x1c-\x1f]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"))),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    name, block, count = F.col("name"), F.col("block"), _parts(F.col("block"), segment_bytes)
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = fields | {"WARC-Profile": profile, "WARC-Refers-To": F.concat(F.lit("<"), "refers_to", F.lit(">"))}
    told = F.concat(_text(HEAD), F.lit("Content-Length: "), F.col("size").cast("string"), _text(END))

    def continuation(n: Column) -> Column:
        number = (n + 1).cast("string")
        total = F.when(n + 1 == count, F.octet_length(block).cast("string"))
        more = date | {"WARC-Segment-Origin-ID": F.concat(F.lit("<"), name, F.lit(">")), "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
        return _built("continuation", F.concat(name, F.lit(":"), number), more, _part(block, n, segment_bytes))

    first = _built("response", name, fields | {"WARC-Segment-Number": F.lit("1")}, _part(block, F.lit(0), segment_bytes))
    segments = F.concat(F.array(first), F.transform(F.sequence(F.lit(1), count - 1), continuation))
    return F.when(F.col("refers_to").isNotNull(), F.array(_built("revisit", name, revisit, told))).when(
        count == 1, F.array(_built("response", name, fields, block))
    ).otherwise(segments)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 20, chunk_bytes: int = 1 << 13) -> None:
    """Write ``pages (name, order, url, html)`` as gzipped WARC files into a new folder.

    ``name`` is a page's identifier, a URI without blanks.  Of pages with equal
    payloads the one of the smallest ``order`` is the response and the others
    revisit it.  Null html is an empty payload.
    """
    hashed = pages.withColumn("body", F.coalesce("html", F.lit("")).cast("binary")).withColumn("sha1", F.sha1("body"))
    shared = hashed.groupBy("sha1").agg(F.min(F.struct(F.isnull("order").alias("none"), "order", "name")).alias("first"), F.count("*").alias("n"))
    shared = materialize(shared.filter("n > 1").select("sha1", F.col("first.name").alias("first")), "payloads")
    refers = F.when(F.col("first") != F.col("name"), F.col("first"))
    rows = hashed.join(shared, "sha1", "left").withColumn("refers_to", refers)
    body = F.when(F.col("refers_to").isNull(), F.col("body"))
    rows = rows.select("name", "url", body.alias("body"), F.octet_length("body").alias("size"), "sha1", "refers_to").hint("rebalance", "name")
    block = F.concat(_text(HEAD), F.lit("Transfer-Encoding: chunked"), _text(END), chunked(F.col("body"), chunk_bytes)).cast("binary")
    records = rows.withColumn("block", block).select(F.explode(_page_records(segment_bytes)))
    records.write.option("compression", "gzip").option("lineSep", END.decode()).text(path)


def parse_records(data: bytes) -> tuple[list[tuple], bytes]:
    """Whole records at the start of ``data``, and what follows them."""
    records, at = [], 0
    while True:
        at = data.find(b"WARC/1.", at)
        end = data.find(END, at) if at >= 0 else -1
        if end < 0:
            return records, data[at:] if at >= 0 else b""
        head = data[at:end].decode("utf-8", "replace")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.split("\r\n")[1:])}
        if not fields.get("content-length", "").isdigit():
            at += 7
            continue
        last = end + len(END) + int(fields["content-length"])
        if last > len(data):
            return records, data[at:]
        uri = lambda name: fields[name].strip("<>") if name in fields else None
        number = lambda name: int(fields[name]) if fields.get(name, "").isdigit() else None
        records.append((
            uri("warc-segment-origin-id") or uri("warc-record-id"), fields.get("warc-type"), uri("warc-refers-to"),
            fields.get("warc-payload-digest", "").partition(":")[2] or None, number("warc-segment-number") or 1,
            number("warc-segment-total-length"), data[end + len(END) : last],
            "warc-segment-number" not in fields and "warc-segment-origin-id" not in fields,
        ))
        at = last


def decode_block(record_type: str | None, digest: str | None, block: bytes) -> tuple:
    """The fields of ``PAYLOAD`` for the whole block of a record."""
    head, _, body = block.partition(END)
    if record_type == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        return None, int(size[1]) if size else None, digest, True
    if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head):
        body = unchunked(body)
    found = base64.b32encode(hashlib.sha1(body or b"").digest()).decode()
    return body, len(body or b""), found, body is not None and digest in (None, found)


def join_segments(records: list[tuple]) -> Iterator[tuple]:
    """The records, those whose segments all follow each other as one; other segments stay as they are."""
    run: list[tuple] = []
    for record in records:
        if run and (record[7] or record[0] != run[0][0] or record[4] != len(run) + 1):
            yield from run
            run = []
        if record[7] or not run and record[4] != 1:
            yield record
            continue
        run.append(record)
        if record[5] is not None and record[5] == sum(len(r[6]) for r in run):
            yield *run[0][:6], b"".join(r[6] for r in run), True
            run = []
    yield from run


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[x.split()[0] for x in schema.split(", ")]).astype(object)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives, continuations under the identifier of their origin.

    ``alone`` is true for a record that is not a segment of a longer one.
    """
    return _read(spark, path, lambda records: records, RECORD)


def _read(spark: SparkSession, path: str, convert: Callable[[list[tuple]], list[tuple]], schema: str) -> DataFrame:
    """What ``convert`` makes of the records of gzipped archives."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_name").alias("file"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, waiting, file = b"", [], None

        def take() -> pd.DataFrame:
            nonlocal rest, waiting
            records, rest = parse_records(b"".join([rest, *waiting]))
            waiting = []
            return _frame(convert(records), schema)

        for batch in batches:
            for name, rows in batch.groupby("file", sort=False):
                if name != file:  # an archive that was cut short must not reach into the next
                    yield take()
                    rest, file = b"", name
                waiting.append(b"\n".join(rows["value"]) + b"\n")
                if sum(map(len, waiting)) > len(rest):  # a long record is looked at again when twice as much has come
                    yield take()
        yield take()

    return lines.mapInPandas(parse, schema)


def read_payloads(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every captured page: ``record_id, record_type, refers_to, payload, payload_bytes, payload_digest, complete``.

    ``complete`` is false if a segment is missing, the total length or the
    digest differs, or the chunk framing is broken.  A revisit has no payload
    of its own but tells its size and digest.  A record that was written twice
    is read once.  Without ``payloads`` they are checked all the same, but the
    column is null, and hardly anything is shuffled.
    """
    def convert(records: list[tuple]) -> list[tuple]:
        rows = []
        for record in join_segments(records):
            found = decode_block(record[1], record[3], record[6]) if record[7] else (None,) * 4
            rows.append((*record[:6], None if record[7] else record[6], record[7], found[0] if payloads else None, *found[1:]))
        return rows

    # Records are decoded where they are read. Only segments that lie apart travel to be joined.
    small = ["segment", "record_type", "refers_to", "digest", "total", "block", "alone", "payload_bytes", "payload_digest", "complete"]
    grouped = _read(spark, path, convert, f"{RECORD}, {PAYLOAD}").groupBy("record_id").agg(
        F.sort_array(F.collect_set(F.struct(*small))).alias("parts"), F.first("payload", ignorenulls=True).alias("payload")
    )

    @F.pandas_udf(PAYLOAD)
    def join(segments: pd.Series) -> pd.DataFrame:
        rows = []
        for parts in segments:
            if parts is None:
                rows.append((None,) * 4)
                continue
            first, block = parts[0], b"".join(p["block"] or b"" for p in parts)
            whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1))
            whole &= len(parts) == 1 or parts[-1]["total"] == len(block)
            *found, complete = decode_block(first["record_type"], first["digest"], block)
            rows.append((found[0] if payloads else None, *found[1:], bool(whole and complete)))
        return _frame(rows, PAYLOAD)

    whole = F.filter("parts", lambda part: part["alone"])
    simple = F.size(whole) == 1  # any other parts are copies of its segments
    rows = grouped.withColumn("joined", join(F.when(~simple, F.col("parts")))).withColumn("first", F.when(simple, whole[0]).otherwise(F.col("parts")[0]))
    first = F.col("first")
    names = [x.split()[0] for x in PAYLOAD.split(", ")]
    own = {name: F.col("payload") if name == "payload" else first[name] for name in names}
    return rows.select(
        "record_id",
        first["record_type"].alias("record_type"),
        F.when(first["record_type"] == "revisit", first["refers_to"]).alias("refers_to"),
        *[F.when(simple, own[name]).otherwise(F.col("joined")[name]).alias(name) for name in names],
    )
