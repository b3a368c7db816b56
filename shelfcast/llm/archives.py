"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Each archive is one row containing its name (``archive``) and ``content``. The content, typically
about 100 MB, stays compressed in memory while records are parsed one at a time. All file I/O uses
Spark's built-in readers and writers, so any storage backend works and task retries do not produce
duplicate output.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sha2,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.archive_formats import (
    ArcRecord,
    RevisitTarget,
    CorruptArchiveError,
    digest,
    parse_arc,
    parse_warc,
    split_http,
)
from shelfcast.llm.arrays import CHUNK_BYTES
from shelfcast.operators.joins import (
    lookup_join,
    require_unique_keys,
    with_group_aggregates,
)
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import materialize

ARC_INDEX_SCHEMA = (
    "archive string, offset long, version int, record_id string, record_type string, url string, "
    "date string, http_headers string, payload_bytes long, payload_digest string, error string"
)
WARC_RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, intact boolean, http_headers string, payload binary"
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder``, using each file name as the archive name."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(substring_index("path", "/", -1).alias("archive"), "content")


def index_arc(archives: DataFrame) -> DataFrame:
    """Return one row per ARC record with its WARC id, type, date and digest, but no payload.

    A corrupt archive yields the records before the corruption, followed by a row with only
    ``archive`` and ``error`` set. Null and empty archives yield no records.
    """

    def index_archive(archive: dict) -> Iterator[dict]:
        try:
            for record in _parse_arc_records(archive):
                yield {
                    **vars(record),
                    "record_id": record.record_id,
                    "record_type": record.record_type,
                    "http_headers": record.http_headers.decode("latin-1"),
                    "payload_bytes": len(record.payload),
                    "payload_digest": digest(record.payload),
                }
        except CorruptArchiveError as error:
            yield {"archive": archive["archive"], "error": str(error)}

    return _flat_map(
        _fill_null_archive_names(archives), index_archive, ARC_INDEX_SCHEMA
    )


def convert_arc(
    archives: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert ARC ``archives`` to ``.warc.gz`` files in a new ``folder`` and return their index.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures become ``response`` records,
    and the rest become ``resource`` records. Responses with identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the one with the lowest ``precedence`` keeps its payload
    and the others become ``revisit`` records that reference it. ``precedence`` is an expression
    over the ``index_arc`` columns and defaults to the date. Nulls sort last, and ties are broken by
    archive and offset.

    Corruption is reported in the index, and all records before it are converted. Archives are keyed
    by name, with null treated as an empty string. Duplicate rows are dropped, and archives with the
    same name but different content raise an error.

    Archives are parsed twice, once to index and once to write, so that only index rows are shuffled
    to find duplicate payloads. Each archive's records stay contiguous and in order.
    """
    archives = _deduplicate_archives(_fill_null_archive_names(archives))
    index = materialize(index_arc(archives))
    precedence = col("date") if precedence is None else precedence
    revisits = _find_revisits(index, min_revisit_bytes, precedence)

    def convert_archive(archive: dict) -> Iterator[bytes]:
        originals = {
            entry["offset"]: RevisitTarget(**entry["original"])
            for entry in archive["revisits"] or ()
        }
        with suppress(CorruptArchiveError):
            for record in _parse_arc_records(archive):
                yield record.as_warc(originals.get(record.offset))

    archives_with_revisits = lookup_join(
        archives, revisits, ["archive"], spread_by="archive"
    )
    write_records(
        archives_with_revisits, convert_archive, folder, ".warc.gz", compression_level
    )
    return index


def read_warc(archives: DataFrame) -> DataFrame:
    """Return one row per WARC record.

    Corrupt archives raise an error; null and empty archives yield no records.

    ``payload_digest`` is the digest declared in the header. ``intact`` indicates whether the block
    matches its declared SHA-1 digest, and is null if none is declared.
    """

    def parse_records(archive: dict) -> Iterator[dict]:
        for fields, block in parse_warc(archive["archive"], archive["content"] or b""):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_headers, payload = split_http(block) if is_http else (b"", block)
            algorithm, _, expected_digest = fields.get(
                "warc-block-digest", ""
            ).partition(":")
            yield {
                "archive": archive["archive"],
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "intact": (
                    expected_digest == digest(block) if algorithm == "sha1" else None
                ),
                "http_headers": http_headers.decode("latin-1"),
                "payload": payload,
            }

    return _flat_map(
        _fill_null_archive_names(archives), parse_records, WARC_RECORD_SCHEMA
    )


def write_records(
    df: DataFrame,
    serialize_row: Callable[[dict], Iterable[bytes]],
    folder: str,
    extension: str,
    compression_level: int = 3,
) -> None:
    """Serialize each row to records and write them to a new ``folder``, one gzip member per record.

    Spark's text writer appends a separator to every value. A gzip member under 16 MB uncompressed
    ends with a zero byte, so that byte is stripped and written back as the separator.
    """

    def compress_records(row: dict) -> Iterator[dict]:
        for record in serialize_row(row):
            member = gzip.compress(record, compression_level, mtime=0)
            if not member.endswith(b"\0"):
                member += gzip.compress(b"", mtime=0)
            yield {"value": member[:-1]}

    members = _flat_map(df, compress_records, "value binary").select(
        col("value").cast("string")
    )
    members.write.text(folder, compression="none", lineSep="\0")
    output_folder = Location(df.sparkSession, folder)
    for name in output_folder.names():
        if name.endswith(".txt"):
            (output_folder / name).rename(
                output_folder / (name.removesuffix(".txt") + extension)
            )


def _flat_map(
    df: DataFrame, map_fn: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each row and emit the flattened results in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                for result in map_fn(row.as_py()):
                    buffer.append(result)
                    buffer_size += sum(
                        len(v) for v in result.values() if isinstance(v, (bytes, str))
                    )
                    if buffer_size >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _fill_null_archive_names(archives: DataFrame) -> DataFrame:
    return archives.select(coalesce("archive", lit("")).alias("archive"), "content")


def _parse_arc_records(archive: dict) -> Iterator[ArcRecord]:
    return parse_arc(archive["archive"], archive["content"] or b"")


def _deduplicate_archives(archives: DataFrame) -> DataFrame:
    """Drop duplicate rows. Content is read and shuffled only if an archive name is duplicated."""
    if archives.groupBy("archive").count().where(col("count") > 1).count() == 0:
        return archives
    content_hashes = archives.select("archive", sha2("content", 256)).distinct()
    require_unique_keys(content_hashes, ["archive"], "the set of archives")
    return archives.dropDuplicates(["archive"])


def _find_revisits(index: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    """Return the offsets of revisit records and the originals they reference, per archive."""
    responses = index.where(
        (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
    )
    sort_key = struct(
        precedence.isNull().alias("unranked"),
        precedence.alias("precedence"),
        "archive",
        "offset",
        struct("record_id", "url", "date").alias("capture"),
    )
    with_original = with_group_aggregates(
        responses,
        ["payload_digest", "payload_bytes"],
        spread_by="record_id",
        first=(F.min, sort_key),
    )
    duplicates = with_original.where(col("record_id") != col("first.capture.record_id"))
    revisit = struct("offset", col("first.capture").alias("original"))
    return materialize(
        duplicates.groupBy("archive").agg(collect_list(revisit).alias("revisits"))
    )
