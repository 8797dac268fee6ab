"""Versioned Parquet tables with atomic, numbered commits.

Rows are staged in a new folder under `data/` and become visible once a JSON manifest under
`versions/` references it. Files are never overwritten or deleted, so a job can read the table it
writes to, an interrupted job has no effect, and all earlier versions remain readable.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import BooleanType, LongType, StructType

from rollbook.errors import NoSuchVersion, VersionConflict
from rollbook.operators.rows import keep_last
from rollbook.storage.filesystem import Folder, escape_glob

# Upserts are merge-on-read. Once there are this many patches, they are compacted into one.
MAX_PATCHES = 32
# Compaction rewrites the whole table once patches reach this fraction of its row count.
MAX_PATCH_FRACTION = 0.25
# Logged batches are compacted into one folder once there are this many.
MAX_LOGGED_BATCHES = 64
# Label of the default part, whose rows can only be replaced all at once.
DEFAULT_PART = "all"
# Tables with this column are sorted by it on write to enable data skipping.
BUCKET = "_bucket"
NUM_BUCKETS = 4_096

_DATA_PREFIX = "data/"
_REVISION = "_revision"
_DELETED = "_deleted"

Parts = Mapping[str, Sequence[str]]


def with_bucket(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Add a `BUCKET` column computed by hashing `keys`."""
    return rows.withColumn(BUCKET, pmod(F.hash(*keys), lit(NUM_BUCKETS)))


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    Attributes:
        number: Version number, starting at 1 in commit order.
        parent: The version this one was derived from, or 0 if there is none.
        base: The latest full-snapshot or sealed version, which may be this one.
        schema: Spark schema of the stored rows, in JSON form.
        parts: Data folders, keyed by the label used to replace them.
        patches: Folders of upserted rows, which override the parts.
        key: Merge key columns used to apply patches.
        annotations: Audit columns that describe how the version was produced. Hidden from
            readers by default.
        notes: Commit metadata recorded by the writing job.
    """

    number: int = 0
    parent: int = 0
    base: int = 0
    schema: Mapping = field(default_factory=dict, repr=False)
    parts: Parts = field(default_factory=dict)
    patches: Sequence[str] = field(default_factory=list)
    key: Sequence[str] = field(default_factory=list)
    annotations: Sequence[str] = field(default_factory=list)
    notes: Mapping[str, str] = field(default_factory=dict)


class VersionedTable:
    """A handle to a versioned table, with snapshot isolation and optimistic concurrency control.

    `head` is the version that was current when the table was opened, and advances only with this
    instance's commits. After a concurrent commit by another writer, the next commit raises
    `VersionConflict` to prevent a lost update.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.path
        latest = self._latest_number()
        self.head = self._load(latest) if latest else Version()

    @property
    def exists(self) -> bool:
        return self.head.number > 0

    @property
    def folders(self) -> list[str]:
        """The full paths of the data folders in the head's parts."""
        return [self._path(folder) for folder in chain(*self.head.parts.values())]

    def version(self, number: int) -> Version:
        if not 1 <= number <= self.head.number:
            description = f"version {number}" if number else "complete version"
            raise NoSuchVersion(f"{self.location} has no {description}")
        return self.head if number == self.head.number else self._load(number)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.version(number) for number in range(1, self.head.number + 1)]

    def lineage(self) -> Iterator[Version]:
        """Yield the head and its ancestors, newest first, skipping rolled-back versions."""
        number = self.head.number
        while number:
            version = self.version(number)
            yield version
            number = version.parent

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List table-owned folders not needed by the last `keep` versions or by a running job.

        Versions share folders, so these are the only ones that are safe to delete.
        """
        if keep < 1:
            raise ValueError("the current version must be kept")
        retained = map(self.version, range(1, self.head.number + 1)[-keep:])
        referenced = (
            folder for v in retained for folder in chain(*v.parts.values(), v.patches)
        )
        # A part may be one of several subfolders that were staged together.
        in_use = {"/".join(folder.split("/")[:2]) for folder in referenced}
        candidates = (
            path
            for path in self._folder.find(f"{_DATA_PREFIX}*")
            if path < self._next_prefix()
        )
        return [self._path(folder) for folder in candidates if folder not in in_use]

    def read(self, number: int | None = None, *, annotated: bool = False) -> DataFrame:
        """Read the given version, defaulting to the head."""
        version = self.version(self.head.number if number is None else number)
        schema = StructType.fromJson(version.schema)
        rows = self._scan(schema, list(chain(*version.parts.values())))
        if version.patches:
            rows = self._patched(rows, version)
        return (
            rows
            if annotated or not version.annotations
            else rows.drop(*version.annotations)
        )

    def read_parts(self, parts: Parts) -> DataFrame:
        """Read the given parts of the head without applying patches."""
        return self._scan(
            StructType.fromJson(self.head.schema), list(chain(*parts.values()))
        )

    def read_unshared(
        self, left_number: int, right_number: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read two versions, skipping their shared folders unless either has patches."""
        versions = left, right = self.version(left_number), self.version(right_number)
        if left.patches or right.patches:
            return self.read(left_number), self.read(right_number)
        shared = set(chain(*left.parts.values())) & set(chain(*right.parts.values()))

        def scan_unshared(version: Version) -> DataFrame:
            unshared = [
                folder
                for folder in chain(*version.parts.values())
                if folder not in shared
            ]
            return self._scan(StructType.fromJson(version.schema), unshared).drop(
                *version.annotations
            )

        return tuple(map(scan_unshared, versions))

    def read_buckets(
        self, bucketed_keys: DataFrame, *, superseded: bool = False
    ) -> DataFrame:
        """Read the head's rows for the buckets in `bucketed_keys`, using predicate pushdown.

        With `superseded`, patches are read in the same scan as the parts instead of being merged.
        Use it only for tables without deletes, where the reader can identify each key's latest row.
        """
        # Collects at most NUM_BUCKETS rows.
        buckets = [
            bucket for (bucket,) in bucketed_keys.select(BUCKET).distinct().collect()
        ]
        folders = [*chain(*self.head.parts.values()), *self.head.patches]
        rows = self.read_parts({DEFAULT_PART: folders}) if superseded else self.read()
        return rows.filter(f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")

    def read_staged(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read staged folders, whether or not they have been committed."""
        return self._scan(schema, folders)

    def publish(
        self, rows: DataFrame, annotations: Sequence[str] = (), **notes: object
    ) -> Version:
        """Write `rows` and commit them as a full snapshot."""
        return self.commit_whole(
            {DEFAULT_PART: [self.stage(rows)]}, rows.schema, annotations, **notes
        )

    def adopt(self, path: str, **notes: object) -> Version:
        """Register existing Parquet data in place as the next version, without copying it."""
        source = Folder(self.spark, path).path
        schema = self.spark.read.parquet(escape_glob(source)).schema
        return self.commit_whole({DEFAULT_PART: [source]}, schema, **notes)

    def put(self, label: str, rows: DataFrame) -> DataFrame:
        """Add or overwrite the part `label` with `rows`, and return the stored rows.

        Labeling rows by run date or micro-batch makes a job's writes idempotent.
        """
        folder = self.stage(rows)
        self.commit_parts({**self.head.parts, label: [folder]}, rows.schema)
        return self._scan(rows.schema, [folder])

    def log(self, batch: str, rows: DataFrame) -> DataFrame:
        """Like `put`, but only the last batch can be retried, so earlier ones may be compacted."""
        completed = {
            label: folders
            for label, folders in self.head.parts.items()
            if label not in (DEFAULT_PART, batch)
        }
        if len(completed) >= MAX_LOGGED_BATCHES:
            compacted = [
                *self.head.parts.get(DEFAULT_PART, []),
                self.stage(_repartition_by_bucket(self.read_parts(completed))),
            ]
            self.commit_parts({DEFAULT_PART: compacted}, rows.schema)
        return self.put(batch, rows)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete: str | None = None,
        **notes: object,
    ) -> DataFrame:
        """Upsert `rows` by `key`, deleting those where the column named by `delete` is true.

        Only `rows` are written. Keys must be unique and non-null. Returns the stored rows.
        """
        if delete:
            changes = rows.withColumnRenamed(delete, _DELETED)
        else:
            changes = rows.withColumn(_DELETED, lit(False))
        if not self.exists:
            self.publish(changes.filter(~col(_DELETED)).drop(_DELETED), **notes)
            return self.read()
        if len(self.head.patches) >= MAX_PATCHES:
            self._fold_patches()
        folder = self.stage(
            changes.withColumn(_REVISION, lit(self.head.number + 1).cast("long"))
        )
        schema = changes.drop(_DELETED).schema
        patches = [*self.head.patches, folder]
        patched = replace(
            self.head, schema=self._widened(schema), patches=patches, key=key
        )
        self._commit(patched, notes)
        return self._scan(schema, [folder])

    def consolidate(self) -> Version:
        """Compact the head's parts and patches into a full snapshot with the same rows."""
        return self.publish(_repartition_by_bucket(self.read()), stage="consolidate")

    def seal(self, **notes: object) -> Version:
        """Merge the head's parts so none can be replaced individually. No data is copied."""
        merged = {DEFAULT_PART: list(chain(*self.head.parts.values()))}
        return self._commit(
            replace(self.head, base=self.head.number + 1, parts=merged), notes
        )

    def restore(self, number: int, **notes: object) -> Version:
        """Roll back to an earlier version by committing it as a new one. No data is copied."""
        return self._commit(self.version(number), notes)

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a new folder that is invisible to readers until it is committed."""
        folder = self._new_folder()
        sorted_rows = (
            rows.sortWithinPartitions(BUCKET) if BUCKET in rows.columns else rows
        )
        self._writer(sorted_rows).save(self._path(folder))
        return folder

    def stage_split(self, rows: DataFrame, by: Column, name: str) -> dict[str, str]:
        """Stage rows in `<name>=<value>` partitions of the low-cardinality expression `by`."""
        folder = self._new_folder()
        self._writer(rows.withColumn(name, by)).partitionBy(name).save(
            self._path(folder)
        )
        partition_paths = self._folder.find(f"{folder}/{name}=*")
        return {unquote(path.partition("=")[2]): path for path in partition_paths}

    def commit_parts(
        self, parts: Parts, schema: StructType, **notes: object
    ) -> Version:
        """Commit `parts` in place of the head's parts, adding any new columns to the schema."""
        return self._commit(
            replace(self.head, parts=parts, schema=self._widened(schema)), notes
        )

    def commit_whole(
        self,
        parts: Parts,
        schema: StructType,
        annotations: Sequence[str] = (),
        **notes: object,
    ) -> Version:
        """Commit a full snapshot that contains only `parts`."""
        snapshot = Version(
            number=self.head.number,
            base=self.head.number + 1,
            schema=schema.jsonValue(),
            parts=parts,
            annotations=annotations,
        )
        return self._commit(snapshot, notes)

    def _commit(self, content: Version, notes: Mapping) -> Version:
        """Commit `content` as the next version, with `content.number` as its parent."""
        version = replace(
            content,
            number=self.head.number + 1,
            parent=content.number,
            notes={name: str(value) for name, value in notes.items()},
        )
        try:
            self._folder.create_text(
                _manifest_path(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise VersionConflict(
                f"{self.location} changed while this job ran"
            ) from error
        self.head = version
        return version

    def _latest_number(self) -> int:
        """Find the latest version by binary search, as streaming jobs create too many to list."""

        def is_missing(number: int) -> bool:
            return not self._folder.has_file(_manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._folder.read_text(_manifest_path(number))))

    def _fold_patches(self) -> None:
        patches, latest = self._patches(self.head)
        if (
            patches.count()
            >= MAX_PATCH_FRACTION * self.read_parts(self.head.parts).count()
        ):
            self.consolidate()
        else:
            compacted = replace(
                self.head, patches=[self.stage(_repartition_by_bucket(latest))]
            )
            self._commit(compacted, {"stage": "consolidate"})

    def _patches(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """Return all patch rows and the latest patch row for each key."""
        metadata_fields = (
            StructType().add(_REVISION, LongType()).add(_DELETED, BooleanType())
        )
        schema = StructType([*StructType.fromJson(version.schema), *metadata_fields])
        patches = self._scan(schema, version.patches)
        needs_dedup = len(version.patches) > 1
        return patches, (
            keep_last(patches, version.key, _REVISION) if needs_dedup else patches
        )

    def _patched(self, rows: DataFrame, version: Version) -> DataFrame:
        patches, latest = self._patches(version)
        unchanged = rows.join(
            patches.select(*version.key), list(version.key), "left_anti"
        )
        upserted = latest.filter(~col(_DELETED))
        return unchanged.select(*rows.columns).union(upserted.select(*rows.columns))

    def _widened(self, schema: StructType) -> dict:
        stored_schema = (
            StructType.fromJson(self.head.schema) if self.exists else StructType()
        )
        new_columns = [
            column for column in schema if column.name not in stored_schema.names
        ]
        # Columns missing from a file are read as null, so all columns must be nullable.
        return StructType([*stored_schema, *new_columns]).toNullable().jsonValue()

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns).filter(lit(False))
        paths = [escape_glob(self._path(folder)) for folder in folders]
        return self._reader().schema(schema).load(paths)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")

    def _new_folder(self) -> str:
        return f"{self._next_prefix()}-{uuid4().hex[:12]}"

    def _next_prefix(self) -> str:
        return f"{_DATA_PREFIX}{self.head.number + 1:08d}"

    def _path(self, folder: str) -> str:
        """Resolve a folder: table-owned ones are relative for portability, external ones absolute."""
        return (
            f"{self.location}/{folder}" if folder.startswith(_DATA_PREFIX) else folder
        )


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Range-partition by `BUCKET`, if present, so each bucket range gets its own files."""
    if BUCKET not in rows.columns:
        return rows
    return rows.repartitionByRange(BUCKET, F.hash(*rows.columns))


def _manifest_path(number: int) -> str:
    return f"versions/{number:08d}.json"
