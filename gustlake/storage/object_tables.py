"""Tables on object stores, where single-file writes are atomic but folder renames are not."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gustlake.storage.locations import Location, escape_glob
from gustlake.storage.schemas import SchemaStore


class ObjectStoreTable:
    """An append-only table that commits with marker files instead of folder renames.

    Each load attempt writes to its own folder, then creates an empty commit marker with the same
    name. Readers open only folders that have a marker, so output from failed attempts is ignored.
    `after_step` is called with "begun" before the data files are written and "written" afterwards.
    """

    def __init__(
        self,
        name: str,
        folder: Location,
        after_step: Callable[[str], None] = lambda step: None,
    ):
        self.name = name
        self.folder = folder
        self._after_step = after_step
        self._schemas = SchemaStore(folder / "schema")

    def create(self, schema: StructType) -> ObjectStoreTable:
        """Create an empty table if it does not exist; otherwise add any missing columns."""
        self._schemas.extend(schema)
        return self

    def loads(self) -> list[str]:
        return list(self._finished())

    def read(self) -> DataFrame:
        """Read all loads committed so far."""
        return self._read(*self._finished().values())

    def count_load(self, load: str) -> int:
        return self._read(self._finished()[load]).count()

    def append_once(self, df: DataFrame, load: str) -> bool:
        """Idempotently append `df` under the ID `load`. Return False if already committed."""
        if load in self._finished():
            return False
        attempt_id = f"{load}@{uuid.uuid4().hex}"
        attempt_folder = (self.folder / "data" / attempt_id).create()
        self._after_step("begun")
        df.write.mode("append").parquet(attempt_folder.path)
        self._after_step("written")
        (self.folder / "finished").add_file(attempt_id, "")
        return True

    def register(self) -> None:
        """Do nothing, since a catalog entry would also expose uncommitted loads."""

    def _finished(self) -> dict[str, str]:
        return {
            name.rpartition("@")[0]: name for name in (self.folder / "finished").names()
        }

    def _read(self, *attempt_ids: str) -> DataFrame:
        paths = (
            escape_glob((self.folder / "data" / attempt_id).path)
            for attempt_id in attempt_ids
        )
        return self.folder.spark.read.schema(self._schemas.load()).parquet(*paths)
