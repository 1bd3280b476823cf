"""WARC archives of web pages: written with an index, read back by coalesced byte ranges.

Each task writes archives of its own; every record is a gzip member, so any
record can be read from its offset and length alone.  The index (one row per
record) is what readers start from.  Archives that a failed task left behind
are in no index and so are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.common import scratch_path, stored

INDEX = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "archive string, offset long, length long"
)
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
CRLF = b"\r\n"
#: Bytes a header value may hold as they are.
PLAIN = frozenset(range(0x21, 0x7F)) - {0x25}


def header_value(text: str) -> str:
    """Text as a header value: control characters, spaces, ``%`` and non-ASCII percent-encoded."""
    return "".join(chr(b) if b in PLAIN else f"%{b:02X}" for b in text.encode("utf-8", "replace"))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a ``response`` record, or a ``revisit`` record if ``refers_to`` is given."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": header_value(url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": "" if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To-Page-ID": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + CRLF + CRLF) + packer.flush()


def fields_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(member: bytes) -> tuple:
    """``RECORDS`` of one gzip member; the payload and its figures come from the record itself."""
    head, _, rest = zlib.decompress(member, 31).partition(CRLF + CRLF)
    fields = fields_of(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(CRLF + CRLF)
    page_id, digest = fields["WARC-Page-ID"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest_of(payload) != digest:
        raise ValueError(f"damaged record of page {page_id}: its payload doesn't match its digest")
    return (
        int(page_id) if page_id else None, fields["WARC-Type"], int(fields["WARC-Refers-To-Page-ID"]) if revisit else None,
        int(fields_of(http)["Content-Length"]), digest, None if revisit else payload,
    )


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a smaller page_id also has."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = stored(pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha1(payload).alias("digest")), "payload-digests")
    # The first page of each repeated payload is stored, so that Spark sees its size and can split a digest that very many pages share.
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(stored(first, "first-payloads"), "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, *, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) below ``folder``; return the stored index.

    The payload is the html in UTF-8, empty for null.  Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the smallest page_id gets the response and larger ones a revisit that refers
    to it; rows that repeat that page_id are responses too.  A null page_id always gives a response.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, out, offset = "", None, 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or offset >= archive_bytes:
                        if out:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                    digest = digest_of(payload)
                    data = record(row["page_id"], row["url"], payload, digest, row["refers_to"], date)
                    out.write(data)
                    rows.append((row["page_id"], row["url"], "response" if row["refers_to"] is None else "revisit", row["refers_to"], len(payload), digest, name, offset, len(data)))
                    offset += len(data)
                text = {1, 2, 5, 6}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if k in text else pa.int64()) for k, c in enumerate(zip(*rows, strict=True))], [c.split()[0] for c in INDEX.split(", ")]
                ) if rows else pa.RecordBatch.from_pylist([], pa.schema([(c.split()[0], pa.string() if k in text else pa.int64()) for k, c in enumerate(INDEX.split(", "))]))
        finally:
            if out:
                out.close()

    typed = pages.select("page_id", "url", "html").join(stored(revisits(pages, min_revisit_bytes), "revisits"), "page_id", "left")
    return stored(typed.mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, *, gap: int = 64 << 10, most: int = 8 << 20, task_bytes: int = 32 << 20) -> DataFrame:
    """The records that the rows of ``index`` name, read from the archives below ``folder``.

    Rows are sorted by place; ranges at most ``gap`` bytes apart are read at once, up to ``most`` bytes.
    There is a task for about every ``task_bytes`` bytes of archive, whatever the size of the index.
    ``payload`` is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def fetch(run: list[tuple[str, int, int]]) -> pa.RecordBatch:
            (name, start, _), (_, last, size) = run[0], run[-1]
            with store.open_input_file(f"{path}/{name}") as source:
                data = source.read_at(last + size - start, start)
            rows = [parse_record(data[offset - start : offset - start + length]) for _, offset, length in run]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for place in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if run and (place[0] != run[-1][0] or place[1] - run[-1][1] - run[-1][2] > gap or place[1] + place[2] - run[0][1] > most):
                    yield fetch(run)
                    run = []
                run.append(place)
        if run:
            yield fetch(run)

    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // task_bytes
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in shared storage, then read every record back (see ``read_records``)."""
    folder = scratch_path(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_records(write_archives(pages, folder, min_revisit_bytes=min_revisit_bytes), folder)
