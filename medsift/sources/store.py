"""Named result collections, stored in a folder or through any Spark connector."""

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import compress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medsift.operators.indicators import INDICATOR_NAMES
from medsift.session import run_concurrently
from medsift.sources.files import FileSystemClient
from medsift.workspace import create_work_folder

log = logging.getLogger(__name__)

# Spark error conditions raised when a connector's target does not exist.
_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


class UnknownCollection(KeyError):
    """Raised when the requested collection does not exist in the store."""


@dataclass(frozen=True)
class _Version:
    """Manifest of the part folders that make up one version of a collection."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    note: dict = field(default_factory=dict)


class FolderStore:
    """Versioned collections under one root folder, each updated atomically.

    Spark writes every result to a new part folder, which is then committed by a manifest in
    ``<name>/versions``. Readers never see partial writes, a failed save leaves the previous version
    intact, and a collection can be computed from its own previous version. Concurrent writers to
    the same collection are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})
        self._files = FileSystemClient(spark, root)
        self._own_versions: dict[str, list[_Version]] = {}
        self._own_parts: set[str] = set()

    def names(self) -> list[str]:
        """List the collections that have at least one committed version."""
        entries = self._files.names(self.root)
        return [
            name
            for name in entries
            if self._files.names(f"{self.root}/{name}/versions")
        ]

    def __contains__(self, name: str) -> bool:
        return self._current(name).number > 0

    def save(self, name: str, df: DataFrame, note: dict | None = None) -> None:
        """Overwrite a collection. ``note`` is small JSON metadata committed with the data."""
        self._publish(name, self._write_part(name, df), df.schema, note)

    def append(
        self, name: str, df: DataFrame, note: dict | None = None, replacing: int = 0
    ) -> None:
        """Append rows to a collection as a new part, superseding its last ``replacing`` parts."""
        parts = self._current(name).parts
        retained_parts = parts[: max(len(parts) - replacing, 0)]
        self._publish(name, self._write_part(name, df), df.schema, note, retained_parts)

    def save_split(
        self, df: DataFrame, name_col: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several collections in one pass. ``name_col`` holds each row's collection name.

        ``columns`` maps each collection to the columns in its schema.
        """
        staging = f"{self.root}/_draft-{uuid4().hex}"
        df.write.format(self.file_format).options(**self.options).partitionBy(
            name_col
        ).save(staging)
        for name, output_cols in columns.items():
            partition_dir = f"{staging}/{name_col}={name}"
            part = _new_part_name()
            # Spark does not create a partition folder for an empty collection.
            self._files.make_folder(partition_dir)
            self._files.move(partition_dir, f"{self._folder(name)}/{part}")
            self._publish(name, part, df.select(*output_cols).schema)
        self._files.remove(staging)

    def stream_folder(self, name: str, schema: StructType) -> str:
        """Return a collection's output folder for Spark's file sink, which keeps its own log."""
        if name not in self:
            self._make_current(name, _Version(1, ["stream"], schema.jsonValue()))
        return f"{self._folder(name)}/stream"

    def load(self, name: str, last_parts: int | None = None) -> DataFrame:
        """Read a collection, or only its ``last_parts`` most recent parts."""
        version = self._current(name)
        if not version.number:
            raise UnknownCollection(f"No collection {name!r} in {self.root}")
        parts = version.parts[-last_parts:] if last_parts else version.parts
        schema = StructType.fromJson(version.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )
        df = reader.load([f"{self._folder(name)}/{part}" for part in parts])
        # Spark moves partition columns to the end, so restore the original order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def note(self, name: str) -> dict:
        """Return the current version's metadata, or an empty dict for an unsaved collection."""
        return self._current(name).note

    def locations(self, name: str) -> list[str]:
        """Return the current version's part folders, for tools that read the files directly."""
        return [f"{self._folder(name)}/{part}" for part in self._current(name).parts]

    def superseded(self, name: str) -> list[str]:
        """Return the part folders that the current version does not reference.

        A run never deletes another run's output, so cleanup is left to the owner's retention job.
        The result also includes the folder of any save still in progress.
        """
        folder = self._folder(name)
        active = {"versions", *self._current(name).parts}
        return [
            f"{folder}/{part}"
            for part in self._files.names(folder)
            if part not in active
        ]

    def checkpoint(self, job: str) -> str:
        """Return a stream's checkpoint location, stored with its results to keep them in sync."""
        return f"{self.root}/_checkpoints/{job}"

    def _folder(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"A collection name takes letters, digits, '_' and '-': {name!r}"
            )
        return f"{self.root}/{name}"

    def _version_file(self, name: str, number: int) -> str:
        return f"{self._folder(name)}/versions/{number:012d}.json"

    def _current(self, name: str) -> _Version:
        folder = f"{self._folder(name)}/versions"
        manifests = self._files.names(folder)
        if not manifests:
            return _Version()
        return _Version(
            **json.loads(self._files.read_text(f"{folder}/{manifests[-1]}"))
        )

    def _make_current(self, name: str, version: _Version) -> None:
        manifest_json = json.dumps(asdict(version))
        self._files.write_text(self._version_file(name, version.number), manifest_json)

    def _write_part(self, name: str, df: DataFrame) -> str:
        part = _new_part_name()
        writer = df.write.format(self.file_format).options(**self.options)
        writer.save(f"{self._folder(name)}/{part}")
        return part

    def _publish(
        self,
        name: str,
        part: str,
        schema: StructType,
        note: dict | None = None,
        retained_parts: Sequence[str] = (),
    ) -> None:
        number = self._current(name).number + 1
        version = _Version(
            number, [*retained_parts, part], schema.jsonValue(), note or {}
        )
        self._make_current(name, version)
        self._own_parts.add(part)
        self._own_versions.setdefault(name, []).append(version)
        self._retire(name)

    def _retire(self, name: str) -> None:
        """Expire all but this instance's last two versions; the previous one may have readers."""
        versions = self._own_versions[name]
        if len(versions) > 2:
            expired = versions.pop(0)
            self._files.remove(self._version_file(name, expired.number))
            for part in self._own_parts.intersection(expired.parts) - set(
                versions[0].parts
            ):
                self._files.remove(f"{self._folder(name)}/{part}")
                self._own_parts.remove(part)


def _new_part_name() -> str:
    return f"part-{uuid4().hex}"


def temporary_store(spark: SparkSession) -> FolderStore:
    """Create an empty store on shared storage that is deleted on application exit."""
    return FolderStore(spark, create_work_folder(spark, "store"))


class ConnectorStore:
    """Collections in an external system, such as a document database, via its Spark connector.

    ``{name}`` in an option value is a placeholder for the collection name, as in
    ``{"database": "safety", "collection": "{name}"}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options: Mapping[str, str],
        checkpoint_root: str,
    ):
        if not any("{name}" in value for value in options.values()):
            raise ValueError(
                "One option must hold {name}, or all collections share one target."
            )
        self.spark = spark
        self._connector = connector
        self._options = dict(options)
        self._checkpoint_root = checkpoint_root.rstrip("/")

    def names(self, candidates: Iterable[str] = INDICATOR_NAMES) -> list[str]:
        """Return the candidates that exist in the external system, regardless of who wrote them.

        Spark connectors cannot list collections, so each name is checked individually.
        """
        names = sorted(set(candidates))
        exists = run_concurrently(
            self.spark, [partial(self.__contains__, name) for name in names]
        )
        return list(compress(names, exists))

    def __contains__(self, name: str) -> bool:
        try:
            return bool(self.load(name).columns)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            return False

    def save(self, name: str, df: DataFrame) -> None:
        """Overwrite a collection. Atomicity depends on the connector."""
        df.write.format(self._connector).options(**self._target(name)).mode(
            "overwrite"
        ).save()

    def load(self, name: str) -> DataFrame:
        """Read a collection."""
        return (
            self.spark.read.format(self._connector).options(**self._target(name)).load()
        )

    def checkpoint(self, job: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self._checkpoint_root}/{job}"

    def _target(self, name: str) -> dict[str, str]:
        return {
            key: value.replace("{name}", name) for key, value in self._options.items()
        }


Store = FolderStore | ConnectorStore


@dataclass(frozen=True)
class SaveOutcome:
    """The result of saving one collection."""

    collection: str
    error: str | None = None

    @property
    def saved(self) -> bool:
        return self.error is None


def save_all(
    store: Store, results: Mapping[str, DataFrame], log_prefix: str
) -> list[SaveOutcome]:
    """Save results concurrently and log each outcome. A failed save does not stop the others."""

    def try_save(name: str) -> SaveOutcome:
        try:
            store.save(name, results[name])
        except Exception as error:
            message = " ".join(
                [f"{type(error).__name__}:", *str(error).splitlines()[:2]]
            )
            log.error("%s: could not save %s: %s", log_prefix, name, message)
            return SaveOutcome(name, message)
        log.info("%s: saved %s", log_prefix, name)
        return SaveOutcome(name)

    return run_concurrently(store.spark, [partial(try_save, name) for name in results])
