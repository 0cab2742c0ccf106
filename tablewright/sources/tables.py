"""Output tables with crash-safe commits.

A table is a plain directory of files, with one subdirectory per partition if partitioned, so any tool can read it.
Spark writes each change to a staging directory (the ``draft``). A small commit file then records the change along
with job metadata (``notes``), such as the last batch applied, and the staged files are moved into place::

    output/statements/month=2024-01-01/part-*.parquet
    output/_publishing/statements/0000000002.json

Opening a table completes any interrupted commit, so only the job that writes a table should open it this way.
Overwritten data is deleted if this run wrote it. Otherwise it is archived in ``_publishing/<table>/retired``.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import SchemaError, TableStateError
from tablewright.sources.formats import read_files, write_files
from tablewright.sources.storage import Location

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = ""
_MADE_IN_THIS_RUN: set[str] = set()

Partition = str | None
"""A value of the partition column, cast to string."""

Verifier = Callable[[DataFrame], None]
"""A callback that validates rows read back from staging and raises to abort the commit."""


@dataclass(frozen=True)
class _TableChange:
    partition_by: str | None
    file_format: str
    version: int = 0
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    draft: str | None = None
    replaced: list[str] = field(default_factory=list)


class StoredTable:
    """A directory-backed table. ``partition_by`` and ``file_format`` are ignored if the table already exists.

    With ``compact``, newly written files are compressed as described in :func:`write_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        compact: bool = False,
    ):
        self.spark = spark
        self.compact = compact
        self._root = Location(spark, path)
        self._work = self._root.parent / "_publishing" / self._root.name
        self._last = self._last_change() or _TableChange(partition_by, file_format)
        self.path = self._root.path
        self.partition_by = self._last.partition_by
        self.file_format = self._last.file_format
        self._move_draft_into_place()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._last.version

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping:
        """The merged metadata of all commits, with the latest value for each key."""
        return self._last.notes

    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition_value, self._root.names()))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        values_df = (
            df.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return {value or None for (value,) in values_df.collect()}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. The result stays valid until that data is overwritten."""
        if not self.exists:
            raise TableStateError(f"no table has been published at {self.path}")
        folders = [_WHOLE_TABLE] if partitions is None else self._folders_of(partitions)
        return self._scan(self._root, folders, StructType.fromJson(self._last.schema))

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        verify: Verifier | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        self._publish(df.schema, self._write_draft(df, verify), [_WHOLE_TABLE], notes)
        return self.read()

    def append(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        verify: Verifier | None = None,
        instead_of: Collection[Partition] = (),
    ) -> None:
        """Append rows, creating the table if needed. Existing rows in the ``instead_of`` partitions are removed."""
        self._require_same_columns(df)
        self._publish(
            df.schema,
            self._write_draft(df, verify),
            self._folders_of(instead_of),
            notes,
        )

    def replace_partitions(
        self,
        df: DataFrame,
        also: Collection[Partition] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``also``."""
        self._require_same_columns(df)
        draft = self._write_draft(df)
        self._publish(
            df.schema,
            draft,
            self._folders_of({*also, *map(_parse_partition_value, draft.names())}),
            notes,
        )

    def _change_file(self, version: int) -> Location:
        return self._work / f"{version:010d}.json"

    def _last_change(self) -> _TableChange | None:
        """Return the latest commit, if any. Versions are contiguous, so exponential search avoids a long listing."""
        bound = 1
        while self._change_file(bound).exists():
            bound *= 2
        version = bisect_left(
            range(1, bound),
            True,
            bound // 2,
            key=lambda v: not self._change_file(v).exists(),
        )
        return (
            _TableChange(**json.loads(self._change_file(version).read_text()))
            if version
            else None
        )

    def _folders_of(self, partitions: Collection[Partition]) -> list[str]:
        return (
            [
                name
                for name in self._root.names()
                if _parse_partition_value(name) in partitions
            ]
            if partitions
            else []
        )

    def _scan(
        self, base_dir: Location, folders: list[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return (
                self.spark.range(1)
                .limit(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        paths = [f"{base_dir.path}/{folder}" for folder in folders]
        return read_files(
            self.spark, paths, self.file_format, schema, basePath=base_dir.path
        ).to(schema.toNullable())

    def _require_same_columns(self, df: DataFrame) -> None:
        if not self.exists:
            return
        expected_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(self._last.schema)
        }
        if expected_dtypes != dict(df.dtypes):
            raise SchemaError(
                f"{self.path} has columns {expected_dtypes}, not {dict(df.dtypes)}"
            )

    def _write_draft(self, df: DataFrame, verify: Verifier | None = None) -> Location:
        draft = self._work / f"draft-{uuid4().hex}"
        try:
            write_files(
                df, draft.path, self.file_format, self.partition_by, self.compact
            )
            if verify:
                verify(self._scan(draft, [_WHOLE_TABLE], df.schema))
        except Exception:
            draft.delete()
            raise
        return draft

    def _publish(
        self,
        schema: StructType,
        draft: Location,
        replaced: list[str],
        notes: Mapping | None,
    ) -> None:
        change = replace(
            self._last,
            version=self.version + 1,
            schema=schema.jsonValue(),
            notes={**self.notes, **(notes or {})},
            draft=draft.name,
            replaced=replaced,
        )
        try:
            self._change_file(change.version).publish_text(json.dumps(asdict(change)))
        except FileExistsError as error:
            raise TableStateError(f"another writer changed {self.path}") from error
        self._last = change
        self._move_draft_into_place(is_own_draft=True)

    def _move_draft_into_place(self, is_own_draft: bool = False) -> None:
        """Apply the latest commit. This is idempotent because each step moves files out of the staging directory."""
        if not self.exists or not (draft := self._work / self._last.draft).exists():
            return
        archive_dir = self._work / "retired" / str(self.version)
        archive_moves = [
            (self._root / name, archive_dir / (name or "table"))
            for name in self._last.replaced
        ]
        archive_moves = [
            (folder, dest)
            for folder, dest in archive_moves
            if folder.exists() and not dest.exists()
        ]
        deletable_dirs = [
            dest
            for folder, dest in archive_moves
            if {folder.path, self.path} & _MADE_IN_THIS_RUN
        ]
        for folder, dest in archive_moves:
            folder.move_to(dest)
        new_dirs = _merge_directory(draft, self._root)
        if not is_own_draft:
            if draft.exists():
                draft.move_to(archive_dir / "draft")
            return
        _MADE_IN_THIS_RUN.update(new_dirs)
        for folder in [
            draft,
            *(
                [archive_dir]
                if len(deletable_dirs) == len(archive_moves)
                else deletable_dirs
            ),
        ]:
            folder.delete()


def _merge_directory(source: Location, target: Location) -> list[str]:
    """Move ``source`` to ``target``, merging recursively if it exists. Return the paths of the new directories."""
    if target.exists():
        return [
            path
            for name in source.names()
            for path in _merge_directory(source / name, target / name)
        ]
    source.move_to(target)
    return [] if target.name.startswith("part-") else [target.path]


def _parse_partition_value(folder: str) -> Partition:
    value = unquote(folder.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value
