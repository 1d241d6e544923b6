"""Split CSV exports into numbered chunk files and deliver them to the streaming job.

Spark's writers cannot set output file names, so tasks write and move chunks directly through
Arrow's file system API. The task functions are nested so that they are serialized with the task.
"""

import logging
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    shiftright,
    sort_array,
    struct,
)

from medsift.functions.csv_text import (
    first_field,
    header_line,
    needs_repair,
    self_contained,
)
from medsift.operators.skew import lookup_join, rows_before
from medsift.session import task_slots
from medsift.sources.csv_records import HEADER_ID, read_records
from medsift.sources.files import FileSystemClient
from medsift.sources.store import FolderStore
from medsift.workspace import materialize, release

log = logging.getLogger(__name__)

CHUNK_SIZE = 5000

# Longer source names are truncated and given a hash suffix to fit the 255-byte file name limit.
_MAX_NAME_LENGTH = 180
# Checksum file for a delivered chunk. The stream ignores names with a leading underscore.
_RECEIPT_PATH_TEMPLATE = "{watched}/_receipts/{path}.sha256"


def split_exports(
    spark: SparkSession, input_path: str, staging_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split a CSV file, or each file in a folder, into chunks. See :func:`write_chunks`."""
    return write_chunks(read_records(spark, input_path), staging_dir, chunk_size)


def write_chunks(
    records: DataFrame, staging_dir: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Write ``<staging_dir>/source=<file>/chunk_0001.csv`` and so on, and return the manifest.

    Each chunk contains the source header and the next ``chunk_size`` records as text, in order. The
    manifest has one row per chunk; ``num_repaired`` counts records whose unterminated field had to
    be closed. Raises ``ValueError`` if undelivered staged chunks would not be overwritten.
    """
    if chunk_size < 1:
        raise ValueError(f"A chunk holds at least one record, not {chunk_size}.")
    spark = records.sparkSession
    staging_uri = _arrow_uri(spark, staging_dir)

    def get_partition_dir(file_name: str) -> str:
        name = quote(file_name, safe="")
        if len(name) > _MAX_NAME_LENGTH:
            name = f"{name[:_MAX_NAME_LENGTH]}-{sha256(name.encode()).hexdigest()}"
        return f"source={name}"

    def write_chunk(table: pa.Table) -> pa.Table:
        table = table.sort_by("record_id")
        texts = table["record_text"].to_pylist()
        entry = table.slice(0, 1).select(["file_name", "chunk_no"]).to_pylist()[0]
        partition_dir = get_partition_dir(entry["file_name"])
        chunk_name = f"chunk_{entry['chunk_no']:04d}.csv"
        fs, root = FileSystem.from_uri(staging_uri)
        fs.create_dir(f"{root}/{partition_dir}")
        # Safe to retry: the content is deterministic, and the temp file is renamed once complete.
        temp_path = f"{root}/{partition_dir}/.draft-{uuid4().hex}"
        content = "\n".join([table["header"][0].as_py(), *texts, ""]).encode()
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, f"{root}/{partition_dir}/{chunk_name}")
        entry.update(
            chunk_name=chunk_name,
            num_records=len(texts),
            first=texts[0],
            last=texts[-1],
        )
        entry.update(num_repaired=sum(table["is_repaired"].to_pylist()))
        entry.update(
            path=f"{partition_dir}/{chunk_name}",
            content_sha256=sha256(content).hexdigest(),
        )
        return pa.Table.from_pylist([entry])

    boundaries = _compute_chunk_boundaries(records, chunk_size)
    _check_no_stale_chunks(boundaries, staging_dir)
    written_chunks = (
        _assign_chunks(records, boundaries, chunk_size)
        .groupBy("file_name", "chunk_no")
        .applyInArrow(
            write_chunk,
            "file_name string, chunk_no bigint, chunk_name string, num_records bigint,"
            " first string, last string, num_repaired bigint, path string, content_sha256 string",
        )
        .select(
            "file_name",
            "chunk_no",
            "chunk_name",
            "num_records",
            first_field(col("first")).alias("first_report_id"),
            first_field(col("last")).alias("last_report_id"),
            "num_repaired",
            "path",
            "content_sha256",
        )
    )
    _get_manifest_store(spark, staging_dir).save("chunks", written_chunks)
    release(boundaries)
    manifest = read_chunk_manifest(spark, staging_dir)
    log.info(
        "wrote %d chunks of up to %d records to %s",
        manifest.count(),
        chunk_size,
        staging_dir,
    )
    return manifest


def read_chunk_manifest(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the latest chunk manifest from a staging folder."""
    return _get_manifest_store(spark, staging_dir).load("chunks")


def read_chunks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read staged data records with their source file, chunk number and position in the chunk."""
    chunks = read_chunk_manifest(spark, staging_dir).select(
        "path",
        "file_name",
        "chunk_no",
        count("*").over(Window.partitionBy("file_name")).alias("num_chunks"),
    )
    records = read_records(spark, staging_dir).withColumnRenamed("file_name", "path")
    chunk_window = Window.partitionBy("path").orderBy("record_id")
    numbered = records.filter(col("record_id") != HEADER_ID).withColumn(
        "record_no", row_number().over(chunk_window)
    )
    return numbered.join(chunks, "path").select(
        "file_name", "chunk_no", "record_no", "num_chunks", "record_text"
    )


def deliver_chunks(
    spark: SparkSession, staging_dir: str, watched_dir: str, limit: int | None = None
) -> int:
    """Move all staged chunks, or the next ``limit``, to the watched folder and return the count.

    Moves are atomic, so the stream never sees a partial file. It reads each path only once, so
    previously delivered chunks are skipped. If a different split of the same export was delivered,
    ``ValueError`` is raised and nothing is moved. Each delivery writes a checksum file, so these
    checks still work after processed chunks are archived. Both folders must be on one file system.
    """
    staging_uri = _arrow_uri(spark, staging_dir)
    watched_uri = _arrow_uri(spark, watched_dir)
    validate_staging_path(spark, staging_dir, watched_dir)

    def add_delivery_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, target_root = FileSystem.from_uri(watched_uri)

        def read_if_exists(path: str) -> bytes | None:
            if fs.get_file_info(path).type != FileType.File:
                return None
            with fs.open_input_stream(path) as stream:
                return stream.readall()

        def get_delivered_checksum(path: str) -> str | None:
            if checksum := read_if_exists(
                _RECEIPT_PATH_TEMPLATE.format(watched=target_root, path=path)
            ):
                return checksum.decode()
            # A delivery may have been interrupted between moving a chunk and writing its checksum.
            content = read_if_exists(f"{target_root}/{path}")
            return None if content is None else sha256(content).hexdigest()

        def get_state(
            path: str, chunk_no: int, is_last: bool, content_sha256: str
        ) -> str:
            next_chunk_path = f"{path.rpartition('/')[0]}/chunk_{chunk_no + 1:04d}.csv"
            if is_last and get_delivered_checksum(next_chunk_path):
                return "conflict"
            if (checksum := get_delivered_checksum(path)) is None:
                return "due"
            return "delivered" if checksum == content_sha256 else "conflict"

        for batch in batches:
            chunks = batch.select(
                ["path", "chunk_no", "is_last", "content_sha256"]
            ).to_pylist()
            yield batch.append_column(
                "state", pa.array([get_state(**c) for c in chunks], pa.string())
            )

    def move_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, source_root = FileSystem.from_uri(staging_uri)
        target_root = FileSystem.from_uri(watched_uri)[1]
        for batch in batches:
            for path, checksum in zip(
                batch["path"].to_pylist(), batch["content_sha256"].to_pylist()
            ):
                # An earlier attempt at this task may have moved the file already.
                if fs.get_file_info(f"{source_root}/{path}").type == FileType.File:
                    fs.create_dir(f"{target_root}/{path}".rpartition("/")[0])
                    fs.move(f"{source_root}/{path}", f"{target_root}/{path}")
                checksum_path = _RECEIPT_PATH_TEMPLATE.format(
                    watched=target_root, path=path
                )
                fs.create_dir(checksum_path.rpartition("/")[0])
                with fs.open_output_stream(checksum_path) as stream:
                    stream.write(checksum.encode())
            yield batch

    pending = _get_pending_chunks(spark, staging_dir)
    chunks = materialize(
        pending.mapInArrow(
            add_delivery_state, f"{pending.schema.toDDL()}, state string"
        )
    )
    if conflict := chunks.filter("state = 'conflict'").first():
        raise ValueError(
            f"Other chunks of {conflict.file_name} were delivered to {watched_dir} before, and a stream"
            " would not read the new ones. Deliver new records as an export of their own, or start"
            " over with a new watched folder and store."
        )
    to_deliver = chunks.filter("state = 'due'").repartition(task_slots(spark), "path")
    if limit is not None:
        to_deliver = to_deliver.orderBy("file_name", "chunk_no").limit(limit)
    num_delivered = to_deliver.mapInArrow(move_chunks, chunks.schema).count()
    release(chunks)
    log.info("delivered %d chunks to %s", num_delivered, watched_dir)
    return num_delivered


def validate_staging_path(
    spark: SparkSession, staging_dir: str, watched_dir: str
) -> None:
    """Reject a staging folder inside the watched folder, where chunks would be counted twice."""
    if f"{_arrow_uri(spark, staging_dir)}/".startswith(
        f"{_arrow_uri(spark, watched_dir)}/"
    ):
        raise ValueError(
            f"The staging folder {staging_dir} lies in the watched folder {watched_dir}."
        )


def _get_pending_chunks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return the manifest entries whose files are still in the staging folder."""
    staging_uri = _arrow_uri(spark, staging_dir)

    def filter_existing_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(staging_uri)
        for batch in batches:
            file_infos = fs.get_file_info(
                [f"{root}/{path}" for path in batch["path"].to_pylist()]
            )
            yield batch.filter(
                pa.array(
                    [info.type == FileType.File for info in file_infos], pa.bool_()
                )
            )

    is_last = col("chunk_no") == F.max("chunk_no").over(Window.partitionBy("file_name"))
    chunks = read_chunk_manifest(spark, staging_dir).select(
        "file_name", "chunk_no", "path", "content_sha256"
    )
    chunks = chunks.withColumn("is_last", is_last).repartition(
        task_slots(spark), "path"
    )
    return chunks.mapInArrow(filter_existing_files, chunks.schema)


def _check_no_stale_chunks(boundaries: DataFrame, staging_dir: str) -> None:
    spark = boundaries.sparkSession
    if "chunks" not in _get_manifest_store(spark, staging_dir):
        return
    planned_counts = boundaries.groupBy("file_name").agg(
        expr("max(chunks_before + size(openers)) AS chunks")
    )
    pending = _get_pending_chunks(spark, staging_dir).join(
        planned_counts, "file_name", "left"
    )
    if stale := pending.filter("chunk_no > ifnull(chunks, 0)").first():
        raise ValueError(
            f"{staging_dir} still holds {stale.path}, which this split would not replace."
            " Deliver it first, or use another staging folder."
        )


def _band(chunk_size: int) -> Column:
    """Bucket record ids into ranges (bands) that span at most a few chunks."""
    return shiftright("record_id", min(chunk_size.bit_length() + 3, 16)).alias("band")


def _compute_chunk_boundaries(records: DataFrame, chunk_size: int) -> DataFrame:
    """For each file and band, count the chunks started earlier and list the ids that start a chunk.

    Only record order is needed, not record text, except for each file's header.
    """
    bands = materialize(
        records.groupBy("file_name", _band(chunk_size)).agg(
            sort_array(collect_list("record_id")).alias("ids"),
            F.min(struct("record_id", "record_text")).alias("first"),
        )
    )
    headers = bands.groupBy("file_name").agg(
        F.min("first")["record_id"].alias("header_id"),
        header_line(F.min("first")["record_text"]).alias("header"),
    )
    levels = ("shiftright(band, 40) AS top", "shiftright(band, 20) AS middle", "band")
    band_sizes = bands.selectExpr("file_name", *levels, "size(ids) AS size")
    boundaries = materialize(
        bands.join(
            rows_before(band_sizes, band_sizes.columns[:-1], len(levels)),
            ["file_name", "band"],
        )
        .join(headers, "file_name")
        .selectExpr(
            *headers.columns,
            "band",
            # The header is record 0, so chunks start at records 1, 1 + chunk_size and so on.
            f"if(rows_before = 0, 0, (rows_before + {chunk_size - 2}) DIV {chunk_size})"
            " AS chunks_before",
            "filter(ids, (id, at) -> id != header_id"
            f" AND (rows_before + at - 1) % {chunk_size} = 0) AS openers",
        )
    )
    release(bands)
    return boundaries


def _assign_chunks(
    records: DataFrame, boundaries: DataFrame, chunk_size: int
) -> DataFrame:
    """Assign ``chunk_no`` to data records and attach the header to each chunk's first record."""
    joined = lookup_join(
        records.select("*", _band(chunk_size)),
        boundaries,
        ["file_name", "band"],
        "record_id",
    )
    return joined.filter("record_id != header_id").select(
        "file_name",
        expr(
            "chunks_before + size(filter(openers, id -> id <= record_id)) AS chunk_no"
        ),
        "record_id",
        self_contained(col("record_text")).alias("record_text"),
        needs_repair(col("record_text")).alias("is_repaired"),
        expr("if(array_contains(openers, record_id), header, NULL) AS header"),
    )


def _get_manifest_store(spark: SparkSession, staging_dir: str) -> FolderStore:
    return FolderStore(spark, f"{staging_dir}/_manifests")


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return FileSystemClient(spark, path).arrow_uri(path)
