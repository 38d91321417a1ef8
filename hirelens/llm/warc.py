"""Web archives in WARC 1.1 with one Zstandard frame per record.

Records are small and alike, so each archive carries a dictionary built from its own first
records, in a skippable frame at its start. Every record can then be decompressed by itself.
A payload that an earlier record already holds is not stored again: a revisit record
refers to it.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.shared import stored
from hirelens.operators.joins import salted_lookup

#: First bytes of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Records and bytes that a dictionary is built from at most, and its own size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 8 << 20, 64 << 10
#: An archive is closed and the next one begun beyond this size.
ARCHIVE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id}')}>"


def headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def record(page: dict, date: str) -> bytes:
    """The WARC record of a page; ``refers_to`` names the page whose payload it repeats."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    block = headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": len(payload)})
    block += b"" if revisit else payload
    return headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date, "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": record_id(page["refers_to"]) if revisit else None,
        "X-Page-ID": page["page_id"], "X-Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def build_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None where they are too few to gain from one."""
    size = min(DICTIONARY_BYTES, sum(map(len, sample)) // 10)
    try:
        return zstandard.train_dictionary(size, sample)
    except zstandard.ZstdError:
        return None


def write_archive(records: Iterator[bytes], file: io.IOBase, archive_bytes: int) -> int:
    """Write records until there are none left or the archive is full; returns how many."""
    sample, size = [], 0
    for data in records:
        sample.append(data)
        size += len(data)
        if len(sample) >= SAMPLE_RECORDS or size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    if dictionary:
        content = dictionary.as_bytes()
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    written = many = 0
    for source in (sample, records):
        for data in source:
            many, written = many + 1, written + file.write(compress(data))
            if source is records and written >= archive_bytes:
                return many
    return many


def read_archive(file: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time."""
    start = file.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", start)[1]))
        start = b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        Joined(start, file), read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 16)
    while first := lines.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        fields = {}
        while (line := lines.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block


class Joined(io.RawIOBase):
    """Bytes already read from a file, then the rest of it."""

    def __init__(self, start: bytes, file: io.IOBase):
        self.start, self.file = start, file

    def read(self, size: int = -1) -> bytes:
        if self.start:
            data, self.start = self.start, b""
            return data
        return self.file.read(size)


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", min_bytes: int = 100) -> DataFrame:
    """``page_id, url, payload, digest`` and ``refers_to``: of pages with equal payloads of
    ``min_bytes`` or more, all but the smallest id refer to that one."""
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        content.alias("payload"), F.sha2(content, 256).alias("digest"))
    first = (rows.where(F.length("payload") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (salted_lookup(rows, first, "digest", "page_id")
            .withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
            .drop("first"))


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
          archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive pages (see :func:`with_revisits`) as ``*.warc.zst`` files in ``folder``.

    Every task writes archives of its own, so any number of workers write at once. Returns
    one row per archive, ``path`` and ``records``. A task that is repeated writes new files,
    and only the files of finished tasks are in the result. ``folder`` is a path or URI that
    all workers share; ``date`` is the capture time in the records. A task begins its next
    archive when one has reached ``archive_bytes``.

    A NULL payload is an empty one and a NULL url has no header. Pages with a NULL id are
    archived as responses. Repeated rows are archived as often as they come, under the same
    record id. An empty table makes no archive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        task = TaskContext.get()
        records = (record(page, date) for batch in batches for at in range(0, len(batch), 100)
                   for page in batch.slice(at, 100).to_pylist())
        for number, first in enumerate(records):
            name = f"{task.partitionId():05d}-{number:03d}-{task.taskAttemptId()}.warc.zst"
            with target.open_output_stream(f"{base}/{name}", compression=None) as file:
                # chain() leaves records open for the next archive; a generator would close it.
                many = write_archive(chain([first], records), file, archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [many]})

    return stored(pages.mapInArrow(run, "path string, records long"))


def read(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, read record by record.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest, refers_to`` and
    ``payload``, which is NULL for revisits. Length and digest of a response are those of the
    payload that was read; a ValueError says where its headers name others.
    """

    schema = pa.schema({
        "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
        "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(),
        "payload": pa.binary()})

    def row(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        number = lambda key: int(fields[key]) if key in fields else None
        size = int(http.partition(b"Content-Length: ")[2].split()[0])
        digest = fields["WARC-Payload-Digest"].partition(":")[2]
        if fields["WARC-Type"] == "response":
            named, size, digest = (size, digest), len(payload), hashlib.sha256(payload).hexdigest()
            if named != (size, digest):
                raise ValueError(f"payload differs from its headers in record {fields['WARC-Record-ID']}")
        return {"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"),
                "record_type": fields["WARC-Type"],
                "payload_bytes": size, "payload_digest": digest,
                "refers_to": number("X-Refers-To-Page-ID"),
                "payload": payload if fields["WARC-Type"] == "response" else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            source, name = fs.FileSystem.from_uri(path)
            with source.open_input_stream(name, compression=None) as file:
                rows, size = [], 0
                for fields, block in read_archive(file):
                    rows.append(row(fields, block))
                    size += len(block)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A task for each archive: paths are so short that Spark would put them all into one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, url string, record_type string, payload_bytes long,"
             " payload_digest string, refers_to long, payload binary")
