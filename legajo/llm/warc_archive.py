"""WARC archives as chunked record tables.

A payload travels as rows of ``(record_id, chunk_no, data)`` of bounded size, each with the number
of bytes and the SHA-1 digest up to there, so neither writing nor reading holds a whole record as
one value once it is chunked.  Spark's text source writes and reads the files: records hold HTTP
responses in chunked transfer encoding, whose lines end as WARC lines do.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm.tables import read_corpus_table, stored, text_slices
from legajo.session import work_path

CHUNK_BYTES = 64 * 1024
LEAST_BYTES = 0
LINE_END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CHUNK_SCHEMA = ("record_id string, record_type string, refers_to string, chunk_no int, data binary, bytes_so_far long, "
                "digest_so_far string, last boolean, intact boolean")


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column: each 5 hex digits are 4 letters."""
    digits = F.sha1(payload)
    letters = []
    for part in range(8):
        value = F.conv(F.substring(digits, 5 * part + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def mark_revisits(records: DataFrame, order_col: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` and ``refers_to`` to rows with a binary ``payload``.

    Of records with equal payloads of at least ``least_bytes``, that of the smallest ``order_col``
    is the response and ``refers_to`` of the others names it; it is null for responses.  Payloads
    stay out of the shuffle unless some repeat.
    """
    digests = stored(records.select(order_col, F.octet_length("payload").cast("long").alias("payload_bytes"),
                                    base32_sha1(F.col("payload")).alias("payload_digest")), "payload_digests")
    firsts = (digests.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
              .agg(F.min(order_col).alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisits = stored(digests.join(firsts, ["payload_digest", "payload_bytes"])
                      .filter(F.col(order_col) != F.col("refers_to")).select(order_col, "refers_to").distinct(), "revisits")
    return (records.withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                                 "payload_digest": base32_sha1(F.col("payload"))})
            .join(revisits, order_col, "left"))


def _record_lines(date: str, chunk_bytes: int):
    def lines(record, uri, payload, size, digest, refers_to):
        http = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
        head = ["WARC/1.1", f"WARC-Record-ID: <{record}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
        if uri is not None:
            head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", uri))
        if refers_to is None:
            http.append("Transfer-Encoding: chunked")
            frames = [min(chunk_bytes, size - at) for at in range(0, size, chunk_bytes)]
            body = sum(len(f"{n:x}") + n + 4 for n in frames) + 5
            head.append("WARC-Type: response")
        else:
            http.append(f"Content-Length: {size}")
            frames, body = [], 0
            head += ["WARC-Type: revisit", f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
        http = LINE_END.join(http) + LINE_END
        head += ["Content-Type: application/http; msgtype=response",
                 f"Content-Length: {len(http.encode()) + 2 + body}", "", http]
        yield LINE_END.join(head).encode()
        at = 0
        for n in frames:
            yield f"{n:x}{LINE_END}".encode() + payload[at:at + n]
            at += n
        if refers_to is None:
            yield b"0\r\n"
        yield b"\r\n"

    def run(batches):
        for part in text_slices(batches, "payload"):
            out, size = [], 0
            for row in zip(*(part.column(c).to_pylist() if c != "payload" else (memoryview(v.as_buffer()) for v in part.column(c))
                             for c in ("record_id", "uri", "payload", "payload_bytes", "payload_digest", "refers_to"))):
                for line in lines(*row):
                    out.append(line)
                    size += len(line)
                    if size > 16 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
    return run


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one WARC record for each row to gzip files in the new folder ``path``.

    ``records`` has ``record_id`` (a URI), ``uri`` (may be null), binary ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``refers_to`` (the record that a revisit repeats).
    """
    (records.mapInArrow(_record_lines(date, chunk_bytes), "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", LINE_END).option("compression", "gzip").text(path))


def _chunks(with_data: bool):
    def records(lines):
        """Chunk rows of each record, from the lines of whole files in order."""
        for line in lines:
            if not line.startswith(b"WARC/"):
                continue
            head, http = _fields(lines), _fields(lines)
            record, refers = (head.get(k, "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to"))
            declared = head.get("warc-payload-digest", "").removeprefix("sha1:")
            kind = head.get("warc-type")
            if kind == "revisit":
                yield record, kind, refers, 0, b"", int(http.get("content-length", 0)), declared, True, True
                continue
            digest, number, total = hashlib.sha1(), 0, 0
            data = _frame(lines)
            while True:
                following = _frame(lines) if data else b""
                digest.update(data)
                total += len(data)
                so_far = b32encode(digest.digest()).decode()
                last = not following
                yield (record, kind, None, number, data if with_data else None, total, so_far, last,
                       so_far == declared if last else None)
                if last:
                    break
                data, number = following, number + 1

    def run(batches):
        lines = (v.as_py() for batch in batches for v in batch.column(0))
        out, size = [], 0
        for row in records(lines):
            out.append(row)
            size += len(row[4] or b"") + 200
            if size > 16 * CHUNK_BYTES:
                yield _chunk_batch(out)
                out, size = [], 0
        if out:
            yield _chunk_batch(out)
    return run


def _chunk_batch(rows) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=[f.split()[0] for f in CHUNK_SCHEMA.split(", ")])


def _fields(lines) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    found = {}
    for line in lines:
        if not line:
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _frame(lines) -> bytes:
    """The next chunk of a chunked body; empty at its end."""
    size = int(next(lines, b"0").partition(b";")[0] or b"0", 16)
    parts, got = [], -2
    while got < size:
        line = next(lines, None)
        if line is None:
            raise ValueError("a WARC file ends within a record")
        parts.append(line)
        got += len(line) + 2
    return b"\r\n".join(parts)


def read_warc_chunks(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of archives that ``write_warc`` wrote.

    One row for each chunk, and one for each empty or revisit record.  ``bytes_so_far`` and
    ``digest_so_far`` cover the payload up to and with the chunk; ``intact`` tells on the last chunk
    whether the digest is the declared one.  Gzip files are read by one task each, in order.
    """
    lines = spark.read.option("lineSep", LINE_END).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(_chunks(with_data), CHUNK_SCHEMA)


def page_archive(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and list the records read back."""
    name = "urn:x-page:"
    pages = read_corpus_table(spark, tables_dir, "pages").select(
        "page_id", F.col("url").alias("uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = mark_revisits(pages, "page_id").withColumns({
        "record_id": F.concat(F.lit(name), F.col("page_id")),
        "refers_to": F.concat(F.lit(name), F.col("refers_to"))})
    path = path or work_path(spark, "page_archive")
    write_warc(records, path)
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_warc_chunks(spark, path, with_data=False).filter("last").select(
        number("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"), "intact")
