"""Persist schemas between runs, with additive-only schema evolution."""

from __future__ import annotations

import json

from pyspark.sql.types import StructField, StructType

from gustlake.storage.locations import Location


class SchemaStore:
    """Stores one JSON file per schema version, outside any checkpoint so streams can share it."""

    def __init__(self, folder: Location):
        self.folder = folder

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self.folder.names()]

    def load(self, version: int | None = None) -> StructType | None:
        """Load the given schema version, or by default the latest (None if the store is empty)."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        return StructType.fromJson(
            json.loads((self.folder / _file_name(version)).read_text())
        )

    def extend(self, schema: StructType, **extra_metadata: object) -> list[str]:
        """Store a version that adds the new columns in `schema`, and return their names.

        Column names are compared case-insensitively, and no version is stored if none are new.
        The metadata of each added column records its `version` and any `extra_metadata`.
        """
        stored_schema = self.load() or StructType()
        existing_names = {name.lower() for name in stored_schema.names}
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_names
        ]
        if new_fields:
            version = max(self.versions(), default=0) + 1
            provenance = {"version": version, **extra_metadata}
            for field in new_fields:
                stored_schema.add(
                    StructField(
                        field.name, field.dataType, True, field.metadata | provenance
                    )
                )
            self.folder.add_file(_file_name(version), stored_schema.json())
        return [field.name for field in new_fields]


def _file_name(version: int) -> str:
    return f"{version:06d}.json"
