"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records in the order of their URL keys, host
reversed (``com,example)/path``), so a site lies together.  The index has two
levels: compressed blocks of sorted capture lines, and a sparse directory with
the first key of each block.  A lookup searches the directory, reads one block,
searches that, and reads the records' byte ranges only.

Tasks reach the archive folder through ``pyarrow.fs`` (local paths, ``hdfs://``,
``s3://``, ``gs://``).  A repeated task writes new files; the directory names only
the files of tasks that succeeded.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir

BLOCK_LINES = 300
READ_BYTES = 16_000_000  # payloads that a reading task holds before it hands them on
DIRECTORY_TYPE = "file string, first_key string, last_key string, offset long, length long"
CAPTURE_TYPE = "url_key string, url string, page_id {}, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to {}"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host reversed and in lower case, then path and query; a NULL URL has the empty key."""
    head = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)(?::\d*)?"
    host = F.lower(F.regexp_extract(url, head, 1))
    rest = F.regexp_replace(F.regexp_replace(url, head, ""), "#.*$", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(r, date: str) -> bytes:
    payload = (r.html or "").encode()
    revisit = r.first_id is not None and r.first_id != r.page_id
    body = _HTTP + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((r.url or "").splitlines()),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
        "X-Payload-Length": len(payload),
        "X-Page-ID": json.dumps(r.page_id),
    }
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page": json.dumps(r.first_id)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 4, mtime=0)


def read_record(raw: bytes) -> dict:
    """The fields of one gzipped WARC record; a revisit has no payload of its own."""
    head, body = gzip.decompress(raw).split(b"\r\n\r\n", 1)
    h = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = body[:int(h["Content-Length"])].split(b"\r\n\r\n", 1)[1]
    revisit = h["WARC-Type"] == "revisit"
    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged record of {h['WARC-Target-URI']}")
    return {"url": h["WARC-Target-URI"], "page_id": json.loads(h["X-Page-ID"]), "payload": None if revisit else payload,
            "payload_bytes": int(h["X-Payload-Length"]), "payload_digest": digest, "record_type": h["WARC-Type"],
            "refers_to": json.loads(h.get("X-Refers-To-Page", "null"))}


def _writer(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, out, index, lines, blocks = f"{path}/{uuid.uuid4().hex}", None, None, [], []
        records_at = index_at = 0

        def flush() -> None:
            nonlocal index_at, lines
            block = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            index.write(block)
            blocks.append((name.rsplit("/", 1)[1], lines[0][0], lines[-1][0], index_at, len(block)))
            index_at, lines = index_at + len(block), []

        for batch in batches:
            for r in batch.astype({"page_id": object, "first_id": object}).itertuples():
                if out is None:
                    out, index = store.open_output_stream(name + ".warc.gz", compression=None), store.open_output_stream(name + ".idx", compression=None)
                record = _record(r, date)
                out.write(record)
                lines.append((r.url_key, records_at, len(record)))
                records_at += len(record)
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if out is not None:
            out.close()
            index.close()
            yield pd.DataFrame(blocks, columns=["file", "first_key", "last_key", "offset", "length"])

    return write


class CaptureArchive:
    """WARC files in ``folder`` and the sparse directory of their index blocks."""

    def __init__(self, folder: str, directory: DataFrame, id_type: str):
        self.folder, self.directory, self.id_type = folder, directory, id_type

    @classmethod
    def write(cls, pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
              min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z", broadcast_rows: int = 200_000) -> CaptureArchive:
        """Archive one record per page into ``folder``, a new folder that all executors reach.

        Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
        smallest id is a response and the others revisit it; rows that repeat that id are
        responses too.  NULL html is an empty payload, a NULL URL an empty one.  A NULL
        id counts as larger than all others.  Other columns are not read.
        """
        ensure_checkpoint_dir(pages.sparkSession)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        id_type = dict(pages.select(F.col(key).alias("k")).dtypes)["k"]
        rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
        rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
        copies = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
            F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
        if copies.count() <= broadcast_rows:  # one short row per payload that occurs twice or more
            copies = F.broadcast(copies)
        records = rows.join(copies, "digest", "left").select(url_key(F.col("url")).alias("url_key"), "url", "page_id", "first_id", "html")
        ordered = records.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
        # The ids travel as text so that NULLs do not turn whole numbers into fractions.
        ordered = ordered.withColumns({c: F.col(c).cast("string") for c in ("page_id", "first_id")})
        return cls(folder, ordered.mapInPandas(_writer(folder, date), DIRECTORY_TYPE).checkpoint(), id_type)

    def lookup(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """All captures of the given URLs, each URL looked up once.

        Columns: url_key, url, page_id, payload (NULL for a revisit), payload_bytes,
        payload_digest, record_type and refers_to.  The driver holds one key range per archive file.
        """
        spans = sorted(tuple(r) for r in self.directory.groupBy("file").agg(F.min("first_key"), F.max("last_key")).select(
            "min(first_key)", "max(last_key)", "file").collect())
        firsts, lasts = [s[0] for s in spans], [s[1] for s in spans]

        @F.pandas_udf("array<string>")
        def files_of(keys: pd.Series) -> pd.Series:
            # Files cover the sorted keys in turn; only neighbours can share a key.
            return keys.map(lambda k: [s[2] for s in spans[bisect.bisect_left(lasts, k):bisect.bisect_right(firsts, k)]])

        folder = self.folder

        def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(wanted) and len(blocks):
                store, path = fs.FileSystem.from_uri(folder)
                blocks = blocks.sort_values("offset")
                first, last, file = blocks["first_key"].tolist(), blocks["last_key"].tolist(), blocks["file"].iloc[0]
                loaded: tuple[int, list] = (-1, [])
                with store.open_input_file(f"{path}/{file}.idx") as index:
                    for k in sorted(wanted["url_key"]):
                        for b in range(bisect.bisect_left(last, k), bisect.bisect_right(first, k)):
                            if loaded[0] != b:
                                raw = index.read_at(int(blocks["length"].iloc[b]), int(blocks["offset"].iloc[b]))
                                loaded = b, json.loads("[" + zlib.decompress(raw).decode().replace("\n", ",") + "]")
                            lines = loaded[1]
                            for at in range(bisect.bisect_left(lines, [k]), len(lines)):
                                if lines[at][0] != k:
                                    break
                                found.append((k, file, lines[at][1], lines[at][2]))
            return pd.DataFrame(found, columns=["url_key", "file", "offset", "length"])

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            store, path = fs.FileSystem.from_uri(folder)
            columns = [c.split()[0] for c in CAPTURE_TYPE.split(", ")]
            for batch in batches:
                for file, lines in batch.groupby("file"):
                    with store.open_input_file(f"{path}/{file}.warc.gz") as records:
                        found, held = [], 0
                        for r in lines.itertuples():
                            found.append({"url_key": r.url_key} | read_record(records.read_at(r.length, r.offset)))
                            held += found[-1]["payload_bytes"]
                            if held > READ_BYTES:
                                yield pd.DataFrame(found, columns=columns)
                                found, held = [], 0
                        yield pd.DataFrame(found, columns=columns)

        # As many tasks as archive files: the keys alone are so small that they would be merged into one.
        tasks = max(len(spans), 1)
        keys = urls.select(url_key(F.col(url)).alias("url_key")).distinct()
        located = keys.select("url_key", F.explode(files_of("url_key")).alias("file")).repartition(tasks, "file")
        lines = located.groupBy("file").cogroup(self.directory.repartition(tasks, "file").groupBy("file")).applyInPandas(
            search, "url_key string, file string, offset long, length long")
        captures = lines.mapInPandas(read, CAPTURE_TYPE.format("string", "string"))
        return captures.withColumns({c: F.col(c).cast(self.id_type) for c in ("page_id", "refers_to")})
