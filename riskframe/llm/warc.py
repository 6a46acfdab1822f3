"""Web archives (WARC 1.1) as a Spark data source, and the archiving of pages.

Each record is a gzip member of its own, whose header notes its length. The reader plans one
partition for each file, unpacks a record's header block first, and only goes on to the
payload if the record passes the pushed filters and payloads are wanted
(``option("payload", "false")`` leaves them null).

Folders may be local or anything ``pyarrow.fs`` knows by URI. Written files show up under
their final names only when the whole write has succeeded, so a lost task leaves no records.
"""

from __future__ import annotations

import base64
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

#: Column, header field. The last two columns come from the content.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in list(HEADERS)[:-1]) + ", payload_length long, payload binary"


def _member(content: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds the member's length, for skipping."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(content) + squeeze.flush()
    size = 10 + 2 + 8 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H2sHI", 8, b"sl", 4, size)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    clean = lambda v: re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(v))
    payload = row["payload"] or b""
    lines = ["WARC/1.1", *(f"{field}: {clean(row[c])}" for c, field in HEADERS.items() if row[c] is not None), f"Content-Length: {len(payload)}", "", ""]
    return _member("\r\n".join(lines).encode() + payload + b"\r\n\r\n")


def _members(file: io.IOBase) -> Iterator[tuple[dict[str, str], object]]:
    """Header fields of each record, and a function that unpacks its payload."""
    rest = b""
    while True:
        start = rest + file.read(max(0, 20 - len(rest)))
        if not start:
            return
        if len(start) >= 20 and start[3] & 4 and start[12:14] == b"sl":
            size = struct.unpack_from("<I", start, 16)[0]
            data, known = start + file.read(size - len(start)), True
            data, rest = data[:size], data[size:]
        else:  # another writer's archive: the member ends where unpacking ends
            data, known = start, False
        unpack = zlib.decompressobj(31)
        text = unpack.decompress(data, 2048)
        while b"\r\n\r\n" not in text or not (known or unpack.eof):
            more = unpack.unconsumed_tail or (b"" if known else file.read(1 << 16))
            if not more:
                break
            text += unpack.decompress(more, 0 if not known else 2048)
        if not known:
            rest = unpack.unused_data
        head, _, body = text.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)

        def payload(body=body, unpack=unpack, fields=fields) -> bytes:
            return (body + unpack.decompress(unpack.unconsumed_tail))[: int(fields["Content-Length"])]

        yield fields, payload


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        """Takes equality and membership tests of header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS and f.attribute[0] != "payload_length":
                self.wanted.append((HEADERS[f.attribute[0]], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=False))
        return [InputPartition(f.path) for f in found if f.base_name.endswith(".warc.gz") and f.base_name[0] not in "._"] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        names = [*HEADERS, "payload"]
        kinds = [*[pa.string()] * (len(HEADERS) - 1), pa.int64(), pa.binary()]
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        with store.open_input_stream(partition.value, compression=None) as file:
            for fields, payload in _members(file):
                if any(fields.get(name) not in values for name, values in self.wanted):
                    continue
                length = int(fields.get(HEADERS["payload_length"], fields["Content-Length"]))
                body = payload() if self.payload else None
                rows.append((*(fields.get(h) for h in list(HEADERS.values())[:-1]), length, body))
                size += len(body or b"") + 500
                if size > 8 << 20:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


@dataclass
class _Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/.{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            store.move(f"{root}/.{m.name}", f"{root}/{m.name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def labelled_digest(sha1: Column) -> Column:
    """A hexadecimal SHA-1 as archives state it: labelled and in base 32."""
    return F.udf(lambda x: "sha1:" + base64.b32encode(bytes.fromhex(x)).decode(), useArrow=True)(sha1)


def archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record for each row of ``pages(page_id, url, html)`` to the folder ``path``.

    Of pages with equal payloads, the one with the largest id holds the payload; the others
    are revisits that refer to it. A null payload is empty, a null url leaves its field out. A
    page without an id always holds its payload."""
    register(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    holders = pages.groupBy("digest").agg(F.max("page_id").alias("holder"))
    revisit = F.coalesce(F.col("page_id") != F.col("holder"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    records = pages.join(holders, "digest").select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        labelled_digest(F.col("digest")).alias("payload_digest"),
        F.when(revisit, name("holder")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)
