"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither row updates nor atomic overwrites. Each write therefore creates a new directory,
followed by a small commit file listing the directories that make up the table. Partial writes are never
visible to readers, and retrying a committed version is a no-op.

Upserts are merge-on-read: they write only their own rows, and readers filter out superseded rows by broadcasting
the replaced keys, or a Bloom filter once there are many. At that point the writer rewrites the affected files if
there are few, and otherwise defers compaction until the changes are large relative to the base. Readers and writers
thus scan unchanged rows without shuffling them, and a batch that touches every file does not force a full table
rewrite. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from refinery import files
from refinery.model import Table
from refinery.operators.joins import split_by_bloom_filter, sparse_lookup
from refinery.session import (
    observe_row_count,
    create_local_df,
    materialize,
    table_writer,
    union_all,
)

MAX_CHANGE_FOLDERS = 16
MAX_CHANGE_SHARE = 0.25
MAX_PENDING_KEYS = 250_000

_CHANGE_COLUMNS = "_version bigint, _replaces boolean, _is_marker boolean"
_IS_OLDER = "coalesce(_version, -1) < _replaced_at"
_ADOPTED = "adopted"


@dataclass(frozen=True)
class Commit:
    """A table's state: the `base` directories or files, and the `changes` written since.

    `steps` is the number of commits so far, `pending_keys` is an upper bound on the number of keys that the
    changes replace, and `added` is the directory written by this commit.
    """

    version: int = -1
    steps: int = 0
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    has_upserts: bool = False
    pending_keys: int = 0
    added: str | None = None


class VersionedTable:
    """A table in which every change has a version, such as a batch number. Versions must be increasing."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        before_write: Callable[[], None],
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self._before_write = before_write

    @cached_property
    def latest(self) -> Commit:
        """The latest commit, loaded from storage once and then updated by this instance's writes."""
        file_name = files.last_name(self.spark, f"{self.path}/_commits", "[0-9]*.json")
        return (
            self._load(f"{self.path}/_commits/{file_name}") if file_name else Commit()
        )

    def needs(self, version: int) -> bool:
        """Return whether `version` is yet to be applied. Raise if it is uncommitted but older than the latest."""
        if version > self.latest.version:
            return True
        if not files.exists(self.spark, self._commit_path(version)):
            raise ValueError(
                f"{self.table} is at version {self.latest.version} and cannot take version {version} now"
            )
        return False

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to `keys`, which must be distinct."""
        return self._contents(self.latest, keys)

    def read_chosen(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows selected by `filter_fn`. The scan is materialized, so reuse does not repeat it."""
        commit = self.latest
        return self._current(
            materialize(filter_fn(self._rows(commit.base + commit.changes))), commit
        )

    def read_with_replaced(self) -> DataFrame:
        """Return current rows plus superseded rows not yet compacted. Unlike `read`, this is a plain scan."""
        return self._rows(self.latest.base + self.latest.changes).select(
            self.table.columns
        )

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended or upserted by `version`. The result is empty if the version does not exist."""
        return self._rows(self._written_by(version)).select(self.table.columns)

    def keys_replaced_by(self, version: int) -> DataFrame:
        """Return the keys whose earlier rows were replaced or deleted by `version`."""
        return (
            self._scan(self._written_by(version))
            .filter("_replaces")
            .select(*self.table.key)
            .distinct()
        )

    def adopt(self, version: int) -> None:
        """Convert the files of an unversioned load into the first version, without copying them."""
        if self.needs(version):
            for name in files.list_visible_names(self.spark, self.path):
                files.move(
                    self.spark,
                    f"{self.path}/{name}",
                    f"{self._folder_path(_ADOPTED)}/{name}",
                )
            self.publish(self._folder_path(_ADOPTED), version)

    def replace_history(self, df: DataFrame) -> None:
        """Overwrite the data of all versions, keeping the version and commit count. `df` must not read this table."""
        rewrite_id = (
            f"{len(files.list_visible_names(self.spark, f'{self.path}/_commits')):010d}"
        )
        writer = table_writer(
            df.select(*self.table.columns, lit(rewrite_id).alias("rewrite"))
        ).partitionBy("rewrite")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder_path("")
        )
        base = files.list_visible_names(self.spark, self._folder_path(""))
        self._commit(
            Commit(self.latest.version, self.latest.steps, base),
            suffix=f"_rewritten_{rewrite_id}",
        )

    def stage(self, df: DataFrame) -> str:
        """Write the full table contents without committing, and return the staged path for `publish`."""
        return self._folder_path(self._write(df.select(self.table.columns)))

    def publish(self, staged_path: str, version: int | None = None) -> None:
        """Commit staged data as the table's contents. `version` defaults to the next version."""
        previous_commit = self.latest
        version = previous_commit.version + 1 if version is None else version
        self._commit(
            Commit(
                version, previous_commit.steps + 1, base=[staged_path.rsplit("/", 1)[1]]
            )
        )

    def overwrite(self, df: DataFrame, version: int) -> None:
        if self.needs(version):
            self.publish(self.stage(df), version)

    def append(self, df: DataFrame, version: int) -> None:
        self._add_change(df.select(self.table.columns), version, is_upsert=False)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        replaces: Column | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert `df`, replacing all earlier rows with the same key. Key matching is null-safe.

        Rows for which `replaces` is false are only appended. Earlier rows with a key in `deletes`
        are deleted even if `df` has no replacement for them.
        """
        true_literal = lit(True)
        change_df = df.select(
            *self.table.columns,
            (true_literal if replaces is None else replaces).alias("_replaces"),
        )
        if deletes is not None:
            tombstones_df = deletes.select(
                *self.table.key,
                true_literal.alias("_replaces"),
                true_literal.alias("_is_marker"),
            )
            change_df = union_all([change_df, tombstones_df])
        self._add_change(change_df, version, is_upsert=True)

    def compact(self) -> None:
        """Rewrite the table without superseded rows so that reads are plain scans again."""
        if self.latest.has_upserts:
            self._commit(self._rewritten(self.latest), suffix="_compacted")

    def has_files(self) -> bool:
        """Return whether data files exist for any current, historical or rejected version."""
        return files.has_data_files(self.spark, self._folder_path(""))

    def live_paths(self) -> list[str]:
        """Return the paths referenced by the latest commit. Sibling paths hold historical or rejected versions."""
        commit = self.latest
        names = dict.fromkeys([*commit.base, *commit.changes, commit.added])
        return [self._folder_path(name) for name in names if name]

    def _add_change(self, change_df: DataFrame, version: int, is_upsert: bool) -> None:
        if not self.needs(version):
            return
        previous_commit = self._in_few_folders(self.latest)
        change_df, get_row_count = observe_row_count(
            change_df.withColumn("_version", lit(version).cast("bigint"))
        )
        folder = self._write(change_df)
        changes = [*previous_commit.changes, folder]
        new_commit = replace(
            previous_commit,
            version=version,
            steps=previous_commit.steps + 1,
            changes=changes,
            added=folder,
        )
        if is_upsert:
            new_commit = replace(
                new_commit,
                has_upserts=True,
                pending_keys=previous_commit.pending_keys + get_row_count(),
            )
        # If the pending keys already spanned too many files to compact, they still do, so skip rechecking.
        defer_compaction = (
            previous_commit.pending_keys > MAX_PENDING_KEYS
            and not self._rivals_base(new_commit)
        )
        self._commit(
            self._resolved(new_commit)
            if new_commit.pending_keys > MAX_PENDING_KEYS and not defer_compaction
            else new_commit
        )

    def _rivals_base(self, commit: Commit) -> bool:
        return self._size_of(commit.changes) >= MAX_CHANGE_SHARE * self._size_of(
            commit.base
        )

    def _resolved(self, commit: Commit) -> Commit:
        """Merge pending changes into the base, unless they are small and affect too many base files.

        Only base files that contain a replaced key are rewritten.
        """
        key_columns = self.table.key
        replaced_keys_df = self._replaced(commit)
        affected_files, unaffected_files = [], []
        if commit.base:
            base = self._scan(commit.base)
            matches_df = sparse_lookup(
                base.select(*key_columns, "_metadata.file_name"),
                replaced_keys_df,
                key_columns,
                nulls_match=True,
            )
            matched_names = {
                row.file_name
                for row in matches_df.select("file_name").distinct().collect()
            }
            for path in base.inputFiles():
                (
                    affected_files
                    if path.rsplit("/", 1)[1] in matched_names
                    else unaffected_files
                ).append(path.rsplit("/_versions/", 1)[1])
        if len(affected_files) > MAX_CHANGE_SHARE * len(
            affected_files + unaffected_files
        ) and not self._rivals_base(commit):
            return commit
        df = self._rows(affected_files + commit.changes)
        current_df = sparse_lookup(
            df,
            replaced_keys_df,
            key_columns,
            "left_anti",
            condition=expr(_IS_OLDER),
            nulls_match=True,
        )
        base = [*unaffected_files, self._write(current_df.select(self.table.columns))]
        return Commit(commit.version, commit.steps, base, added=commit.added)

    def _in_few_folders(self, commit: Commit) -> Commit:
        """Compact change directories at the limit. Rewrite the base only if the changes are large relative to it."""
        if len(commit.changes) < MAX_CHANGE_FOLDERS:
            return commit
        if not self._rivals_base(commit):
            return replace(commit, changes=[self._write(self._scan(commit.changes))])
        return self._rewritten(commit)

    def _rewritten(self, commit: Commit) -> Commit:
        return Commit(
            commit.version, commit.steps, base=[self._write(self._contents(commit))]
        )

    def _contents(self, commit: Commit, keys: DataFrame | None = None) -> DataFrame:
        df = self._rows(commit.base + commit.changes)
        if keys is not None and commit.steps:
            df = sparse_lookup(df, keys, self.table.key, nulls_match=True)
        return self._current(df, commit)

    def _current(self, df: DataFrame, commit: Commit) -> DataFrame:
        """Filter out the stored rows in `df` that are superseded by a change in `commit`."""
        if not commit.has_upserts:
            return df.select(self.table.columns)
        key_columns = self.table.key
        replaced_keys_df = self._replaced(commit).withColumnsRenamed(
            {name: f"_their_{name}" for name in key_columns}
        )
        is_replaced = expr(
            " AND ".join(
                [_IS_OLDER, *(f"{name} <=> _their_{name}" for name in key_columns)]
            )
        )
        if commit.pending_keys <= MAX_PENDING_KEYS:
            return df.join(
                broadcast(replaced_keys_df), is_replaced, "left_anti"
            ).select(self.table.columns)
        candidates_df, unmatched_df = split_by_bloom_filter(
            df,
            self._scan(commit.changes).filter("_replaces"),
            key_columns,
            commit.pending_keys,
        )
        return unmatched_df.union(
            candidates_df.join(replaced_keys_df, is_replaced, "left_anti")
        ).select(self.table.columns)

    def _replaced(self, commit: Commit) -> DataFrame:
        replacements_df = self._scan(commit.changes).filter("_replaces")
        return replacements_df.groupBy(*self.table.key).agg(
            F.max("_version").alias("_replaced_at")
        )

    def _written_by(self, version: int) -> list[str]:
        path = self._commit_path(version)
        commit = self._load(path) if files.exists(self.spark, path) else Commit()
        return [commit.added] if commit.added else commit.changes[-1:]

    def _load(self, path: str) -> Commit:
        return Commit(**json.loads(files.read_text(self.spark, path)))

    def _rows(self, folders: list[str]) -> DataFrame:
        return self._scan(folders).filter("_is_marker IS NULL")

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self.table.schema}, {_CHANGE_COLUMNS}"
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(self._folder_path, folders), recursiveFileLookup=True
        )

    def _write(self, df: DataFrame) -> str:
        self._before_write()
        folder = uuid.uuid4().hex
        table_writer(df).parquet(self._folder_path(folder))
        return folder

    def _size_of(self, folders: list[str]) -> int:
        return sum(
            files.get_size_bytes(self.spark, self._folder_path(folder))
            for folder in folders
        )

    def _commit(self, commit: Commit, suffix: str = "") -> None:
        """Write the commit file. Readers use the name that sorts last, so `suffix` supersedes the unsuffixed commit."""
        files.write_text_atomic(
            self.spark,
            self._commit_path(commit.version, suffix),
            json.dumps(asdict(commit)),
        )
        self.latest = commit

    def _folder_path(self, folder: str) -> str:
        return f"{self.path}/_versions/{folder}"

    def _commit_path(self, version: int, suffix: str = "") -> str:
        return f"{self.path}/_commits/{version:020d}{suffix}.json"
