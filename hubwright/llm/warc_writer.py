"""Write web pages to WARC archives, deduplicating payloads that meet a size threshold."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubwright.llm.corpus import deduplicate_by_id, exclude_keys
from hubwright.llm.tasks import Batches, Columns, map_partitions
from hubwright.llm.warc_records import GZIP_FORMAT, resolve_file_system, serialize
from hubwright.operators.skew import lookup_join
from hubwright.sources.files import Folder
from hubwright.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "Page-ID"
GZIP_LEVEL = 3
WRITE_BUFFER_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to an empty directory, one file per task.

    Returns the written files as (path, size, records). Among pages with identical payloads of at
    least `min_revisit_bytes`, the one with the smallest ID is written as a response and the others
    as revisits of it. Each file is renamed to its final name only once complete, and a retried task
    uses the same final name.

    Null html becomes an empty payload and a null url becomes `about:blank`. Large pages are not
    split across records. Rows with a null ID are dropped, and rows are deduplicated by ID, keeping
    the maximum html value. Other columns are ignored, and empty input produces no files.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    output_dir = target.uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = (
            _serialize_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if compress:
            records = (
                zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT) for record in records
            )
        if first_record := next(records, None):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
            )
            yield _write_archive(chain([first_record], records), output_dir, file_name)

    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    revisits = _find_revisits(pages, min_revisit_bytes)
    records = exclude_keys(pages, revisits, "page_id").unionByName(
        revisits, allowMissingColumns=True
    )
    files = map_partitions(
        records, write_partition, "path STRING, size BIGINT, records BIGINT"
    )
    return materialize(files, "archives")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate-payload pages with their `original`. Shuffles digests, not payloads."""
    digests = pages.select(
        "page_id",
        "url",
        F.length("payload").alias("length"),
        F.sha2("payload", 256).alias("digest"),
    )
    digests = materialize(
        digests.filter(F.col("length") >= min_bytes), "payload-digests"
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    duplicates = lookup_join(digests, originals.drop("pages"), ["digest"])
    return materialize(duplicates.filter("page_id != original.page_id"), "revisits")


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest'] or sha256(payload).hexdigest()}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize(fields, HTTP_HEADERS % len(payload) + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
    }
    return serialize(fields, HTTP_HEADERS % page["length"])


def _record_id(page: dict, date: str) -> str:
    name = f"{page['url']} {date} {page['page_id']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _write_archive(
    records: Iterator[bytes], output_dir: str, file_name: str
) -> Columns:
    fs, path = resolve_file_system(output_dir)
    temp_path = f"{path}/_{uuid4().hex}"
    size = count = 0
    with fs.open_output_stream(temp_path, buffer_size=WRITE_BUFFER_BYTES) as file:
        for record in records:
            size, count = size + file.write(record), count + 1
    fs.move(temp_path, f"{path}/{file_name}")
    return {"path": [f"{output_dir}/{file_name}"], "size": [size], "records": [count]}
