"""The catalog and schema from which every job derives its table names and paths."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from gustlake.storage.intermediate import get_shared_folder
from gustlake.storage.keyed_tables import KeyedTable
from gustlake.storage.locations import Location, ScratchFolder
from gustlake.storage.object_tables import ObjectStoreTable
from gustlake.storage.schemas import SchemaStore
from gustlake.storage.tables import DayPartitioning, Table

log = logging.getLogger(__name__)

# These object stores rename a folder by copying its files one by one.
_WITHOUT_ATOMIC_RENAME = ("s3", "s3a", "gs", "wasb", "wasbs")

# Scratch tables requested during this run, keyed by session, namespace folder and table name.
_scratch_tables: dict[tuple[SparkSession, str, str], ScratchTable] = {}


class Namespace:
    """Names tables `<catalog>.<schema>.<name>` and stores files under `<root>/<catalog>/<schema>`.

    The landing folder is also there by default. Set `landing` to use a path on any file system.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        root: str,
        landing: str | None = None,
    ):
        self.spark = spark
        self._parameters = catalog, schema, root, landing
        self.name = f"`{_validate_identifier('catalog', catalog)}`.`{_validate_identifier('schema', schema)}`"
        if not root:
            raise ValueError("The root folder is required")
        self.folder = Location(spark, root).absolute() / catalog / schema
        self._renames_folders = self.folder.scheme() not in _WITHOUT_ATOMIC_RENAME
        self.landing = (
            Location(spark, landing).absolute() if landing else self.folder / "landing"
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION :path",
            args={"path": (self.folder / "managed").path},
        )

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Namespace:
        """Create a uniquely named, empty schema in the current catalog, under the shared folder."""
        schema = f"{purpose}_{uuid.uuid4().hex[:12]}"
        return cls(
            spark, spark.catalog.currentCatalog(), schema, get_shared_folder(spark)
        )

    def reopened(self) -> Namespace:
        """Reopen the namespace from its parameters and stored files, as a restarted job would."""
        return Namespace(self.spark, *self._parameters)

    def qualified(self, name: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self.name}.`{_validate_identifier('table', name)}`"

    def table(self, name: str) -> Table:
        """Return the named table. Requires atomic renames, or a crash could leave a partial load."""
        if not self._renames_folders:
            raise ValueError(
                f"{self.folder} cannot rename folders at once: use an object table"
            )
        return Table(self.qualified(name), self.folder / "tables" / name)

    def object_table(
        self, name: str, after_step: Callable[[str], None] = lambda step: None
    ) -> ObjectStoreTable:
        return ObjectStoreTable(
            self.qualified(name), self.folder / "object_tables" / name, after_step
        )

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        partitioning: DayPartitioning | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.qualified(name), self.table(f"{name}_revisions"), keys, partitioning
        )

    def scratch_table(self, name: str) -> ScratchTable:
        """Return the named scratch table, cached for the run so a later reset can remove it."""
        table = ScratchTable(self.table(name).name, self.folder / "scratch" / name)
        return _scratch_tables.setdefault((self.spark, self.folder.path, name), table)

    def checkpoint(self, name: str) -> Location:
        return self.folder / "checkpoints" / _validate_identifier("checkpoint", name)

    def stored_schema(self, name: str) -> SchemaStore:
        return SchemaStore(
            self.folder / "schemas" / _validate_identifier("table", name)
        )


class ScratchTable:
    """A replay target table and its checkpoint.

    Both share one folder and are always reset and dropped together: an old checkpoint with a new
    table would lose rows, and a new checkpoint with an old table would duplicate them. A table
    orphaned by a killed process is unregistered and never read again. Its files are kept, since
    they could also belong to a process that is still running, and are logged on each reset.
    """

    def __init__(self, name: str, parent: Location):
        self._name = name
        self._parent = parent
        self._folder = ScratchFolder(parent)

    @property
    def table(self) -> Table:
        return Table(self._name, self._folder / "table")

    @property
    def checkpoint(self) -> Location:
        return self._folder / "checkpoint"

    def reset(self) -> ScratchTable:
        """Drop the table and its checkpoint, and switch to a new scratch folder."""
        self.drop()
        self._folder = ScratchFolder(self._parent)
        for name in self._parent.names(hidden=True):
            log.warning(
                "Another process left %s; remove it if that has ended",
                self._parent / name,
            )
        return self

    def drop(self) -> None:
        """Drop the table and its checkpoint if they exist."""
        self.table.unregister()
        self._folder.remove()


def _validate_identifier(kind: str, name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name or ""):
        raise ValueError(
            f"A {kind} name of letters, digits and underscores is required: {name!r}"
        )
    return name
