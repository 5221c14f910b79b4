"""Parquet tables with atomic writes.

A table is an ordinary partitioned Parquet folder, registered in the catalog:

    <table>/000001/_gustlake_load_id=<id>/[<day column>=<day>/]part-*.parquet

Spark writes each load to a hidden staging folder, which is then renamed into place. Readers
therefore never see a partial load, and a load is committed once its folder exists. A full table
rewrite is committed the same way, as the next numbered folder. This requires a file system with
atomic folder renames, and one writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gustlake.functions.text import quoted_name
from gustlake.functions.times import utc_day
from gustlake.session import settings
from gustlake.storage.locations import (
    UNLIMITED_FILE_AGE,
    Location,
    ScratchFolder,
    escape_glob,
)
from gustlake.storage.schemas import SchemaStore

LOAD_ID = "_gustlake_load_id"

# Table comment that identifies gustlake tables in the catalog.
_OWNER_MARKER = "Written by gustlake"

# Metadata key on the day partition column that names its source timestamp column.
_DAY_SOURCE_KEY = "day_of"

# File in a stream's checkpoint that records which data folder the stream reads.
_FOLLOWED = "followed_table"

# The folder rename commits the write, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# By default Spark starts a task for each load's folder just to list it.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class DayPartitioning(NamedTuple):
    """Daily partitioning: `column` holds the UTC date of the timestamp column `source`."""

    column: str
    source: str


class StagedWrite(NamedTuple):
    """An uncommitted write staged in `folder` for the data folder `data`; `rows` is its row count."""

    folder: Location
    data: Location
    rows: int

    def commit(self, load: str) -> None:
        """Atomically commit the staged rows. The ID `load` must not already exist in the table."""
        self.folder.create().rename(_load_partition_folder(self.data, load))


def batch_load_id(stream_id: str, batch_id: int) -> str:
    """Return the load ID for a micro-batch. The ID is stable across retries."""
    return f"{stream_id}.{batch_id:010d}"


def stream_of(load: str) -> str | None:
    """Return the ID of the stream that wrote a load, or None if it is not a micro-batch."""
    return load.rpartition(".")[0] or None


def parse_batch_id(load: str) -> int:
    """Extract the micro-batch ID from a load ID."""
    return int(load.rpartition(".")[2])


class Table:
    """An append-only table with additive schema evolution."""

    def __init__(self, name: str, folder: Location):
        self.name = name
        self.folder = folder
        self.spark = folder.spark

    def exists(self) -> bool:
        return bool(self.folder.names())

    def data_folder(self) -> Location:
        """Return the table's current data folder."""
        folder_names = self.folder.names()
        if not folder_names:
            raise FileNotFoundError(
                f"Table {self.name} has not been created in {self.folder}"
            )
        return self.folder / folder_names[-1]

    def schema(self) -> StructType:
        return _schemas(self.data_folder()).load()

    def layout(self) -> DayPartitioning | None:
        return _get_partitioning(self.schema())

    def loads(self) -> list[str]:
        """Return the committed load IDs, or an empty list if the table does not exist."""
        names = self.data_folder().names() if self.exists() else []
        return [name.removeprefix(f"{LOAD_ID}=") for name in names]

    def is_new(self) -> bool:
        """Return True if no load has ever been committed."""
        return not self.exists() or self.data_folder().is_empty()

    def has_load(self, load: str) -> bool:
        return (
            self.exists() and _load_partition_folder(self.data_folder(), load).exists()
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with each append or rewrite."""
        return ((self._folder_number() - 1) << 32) + len(self.loads())

    def size(self, load: str | None = None) -> int:
        """Return the size in bytes of the table's current files, or of a single load."""
        data_folder = self.data_folder()
        return (
            data_folder if load is None else _load_partition_folder(data_folder, load)
        ).size()

    def read(self, with_load_id: bool = False) -> DataFrame:
        """Read a snapshot of the committed rows. Later writes do not affect the DataFrame.

        The stored schema is used, so no Parquet footer is opened to plan the scan. A column
        reads as null in files written before it was added.
        """
        data_folder = self.data_folder()
        schema = _scan_schema(data_folder)
        with settings(
            self.spark,
            {_LISTING_PARALLELISM_CONF: self.spark.sparkContext.defaultParallelism},
        ):
            df = self.spark.read.schema(schema).parquet(escape_glob(data_folder.path))
        columns = [name for name in schema.names if with_load_id or name != LOAD_ID]
        return df.selectExpr(*map(quoted_name, columns))

    def stream(self, checkpoint: Location | None = None) -> DataFrame:
        """Read the table as a stream, excluding the day partition column.

        A rewrite copies existing rows to new files, which a stream would reprocess. Pass the
        stream's `checkpoint` to raise an error in that case instead.
        """
        data_folder = self.data_folder()
        if checkpoint and not (checkpoint / _FOLLOWED).exists():
            checkpoint.add_file(_FOLLOWED, data_folder.path)
        elif checkpoint and (checkpoint / _FOLLOWED).read_text() != data_folder.path:
            raise RuntimeError(
                f"{self.name} was rewritten since {checkpoint} began to follow it"
            )
        schema = StructType(
            [field for field in self.schema() if _DAY_SOURCE_KEY not in field.metadata]
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(_with_partition_metadata(schema, None)).parquet(
            escape_glob(data_folder.path)
        )

    def count_load(self, load: str) -> int:
        """Count the rows added by a load."""
        return self.read(with_load_id=True).filter(F.col(LOAD_ID) == load).count()

    def create(
        self, schema: StructType, partitioning: DayPartitioning | None = None
    ) -> Table:
        """Create an empty table if it does not exist; otherwise add any missing columns."""
        if self.exists():
            self._widen(self.data_folder(), schema)
            return self
        with ScratchFolder(self.folder) as staging_folder:
            _schemas(staging_folder).extend(
                _with_partition_metadata(schema, partitioning)
            )
            staging_folder.rename(self._next_data_folder())
        return self

    def append(self, df: DataFrame) -> str:
        """Atomically append `df` and return the new load ID."""
        load_id = uuid.uuid4().hex
        self.append_once(df, load_id)
        self.register()
        return load_id

    def append_once(
        self, df: DataFrame, load: str, validate: Callable[[], None] | None = None
    ) -> bool:
        """Idempotently append `df` under the ID `load`. Return False if already committed.

        `validate` runs after the rows are staged. If it raises, they are not committed.
        """
        if not self.exists():
            self.create(df.schema)
        data_folder = self.data_folder()
        if _load_partition_folder(data_folder, load).exists():
            return False
        partitioning = _get_partitioning(self._widen(data_folder, df.schema))
        with ScratchFolder(self.folder) as staging_folder:
            _write(df, staging_folder, partitioning)
            if validate:
                validate()
            staging_folder.rename(_load_partition_folder(data_folder, load))
        return True

    def write_drafts(
        self, df: DataFrame, num_loads: int, folder: Location
    ) -> list[StagedWrite]:
        """Stage `num_loads` loads in one job. `LOAD_ID` holds each row's zero-based load index.

        `folder` must be a new hidden folder under the table's folder.
        """
        data_folder = self.data_folder()
        partitioning = _get_partitioning(
            self._widen(data_folder, _with_partition_metadata(df.schema, None))
        )
        _write(df, folder, partitioning, by_load=True)
        staged_df = self.spark.read.schema(f"{LOAD_ID} long").parquet(
            escape_glob(folder.path)
        )
        row_counts = dict(staged_df.groupBy(LOAD_ID).count().collect())
        return [
            StagedWrite(
                _load_partition_folder(folder, str(index)),
                data_folder,
                row_counts.get(index, 0),
            )
            for index in range(num_loads)
        ]

    def accepts(self, staged_write: StagedWrite) -> bool:
        """Return True if the table has not been rewritten since the write was staged."""
        folder_number = int(staged_write.data.path.rpartition("/")[2])
        return not (self.folder / f"{folder_number + 1:06d}").exists()

    def replace(
        self, df: DataFrame, partitioning: DayPartitioning | None = None
    ) -> Table:
        """Atomically overwrite the table with `df`."""
        return self._swap(df, partitioning, self.loads())

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitioning: DayPartitioning | None = None,
    ) -> Table:
        """Rewrite the table by applying `transform`, keeping its partitioning by default."""
        load_ids = self.loads()
        return self._swap(
            transform(self.read()), partitioning or self.layout(), load_ids
        )

    def retired_folders(self) -> list[Location]:
        """Return the data folders superseded by rewrites. They are retained for active readers."""
        return [self.folder / name for name in self.folder.names()[:-1]]

    def register(self) -> None:
        """Create or update the catalog entry, for readers that use `spark.table` or SQL."""
        data_folder = self.data_folder()
        path = escape_glob(data_folder.path)
        schema = _scan_schema(data_folder)
        catalog_types = (
            _column_types(self.spark.table(self.name).schema)
            if self.is_registered()
            else None
        )
        if (
            catalog_types is None
            or not catalog_types.items() <= _column_types(schema).items()
        ):
            self.unregister()
            self.spark.catalog.createTable(
                self.name, path, "parquet", schema, _OWNER_MARKER
            )
            return
        new_columns = StructType(
            [field for field in schema if field.name.lower() not in catalog_types]
        )
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :path", args={"path": path}
        )

    def unregister(self) -> None:
        """Drop the catalog entry if it exists, leaving the files in place."""
        if self.is_registered():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def is_registered(self) -> bool:
        """Return whether the table is in the catalog. Raise if an unrelated table has its name."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        entry = self.spark.catalog.getTable(self.name)
        if (entry.tableType, entry.description) != ("EXTERNAL", _OWNER_MARKER):
            raise ValueError(
                f"The catalog already has an unrelated table named {self.name}"
            )
        return True

    def _widen(self, data_folder: Location, schema: StructType) -> StructType:
        """Merge new columns from `schema` into the stored schema and return the previous schema."""
        stored_schema = _schemas(data_folder).load()
        stored_types = _column_types(stored_schema)
        incoming_types = _column_types(schema)
        for name in stored_types.keys() & incoming_types.keys():
            if stored_types[name] != incoming_types[name]:
                raise TypeError(
                    f"{self.name}.{name} is {stored_types[name]}, not {incoming_types[name]}"
                )
        if incoming_types.keys() - stored_types.keys():
            _schemas(data_folder).extend(_with_partition_metadata(schema, None))
        return stored_schema

    def _folder_number(self) -> int:
        return max(map(int, self.folder.names()), default=0)

    def _next_data_folder(self) -> Location:
        return self.folder / f"{self._folder_number() + 1:06d}"

    def _swap(
        self,
        df: DataFrame,
        partitioning: DayPartitioning | None,
        replaced_loads: list[str],
    ) -> Table:
        with ScratchFolder(self.folder) as staging_folder:
            _schemas(staging_folder).extend(
                _with_partition_metadata(df.schema, partitioning)
            )
            _write(
                df,
                _load_partition_folder(staging_folder, uuid.uuid4().hex),
                partitioning,
            )
            # A stream may still retry its latest batch, so an empty folder marks it as committed.
            latest_loads = {
                stream_of(load_id): load_id
                for load_id in replaced_loads
                if stream_of(load_id)
            }
            for load_id in latest_loads.values():
                _load_partition_folder(staging_folder, load_id).create()
            if self.loads() != replaced_loads:
                raise RuntimeError(
                    f"{self.name} was written to while it was being rewritten"
                )
            staging_folder.rename(self._next_data_folder())
        self.register()
        return self


def _schemas(data_folder: Location) -> SchemaStore:
    return SchemaStore(data_folder / "_schema")


def _load_partition_folder(data_folder: Location, load: str) -> Location:
    return data_folder / f"{LOAD_ID}={load}"


def _scan_schema(data_folder: Location) -> StructType:
    return _with_partition_metadata(_schemas(data_folder).load(), None).add(
        LOAD_ID, "string"
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _with_partition_metadata(
    schema: StructType, partitioning: DayPartitioning | None
) -> StructType:
    """Drop `LOAD_ID` and field metadata; if partitioned, add a day column tagged with its source."""
    fields = [
        StructField(field.name, field.dataType)
        for field in schema
        if field.name != LOAD_ID
    ]
    if partitioning:
        fields = [field for field in fields if field.name != partitioning.column]
        fields.append(
            StructField(
                partitioning.column,
                DateType(),
                True,
                {_DAY_SOURCE_KEY: partitioning.source},
            )
        )
    return StructType(fields)


def _get_partitioning(schema: StructType) -> DayPartitioning | None:
    for field in schema:
        if _DAY_SOURCE_KEY in field.metadata:
            return DayPartitioning(field.name, field.metadata[_DAY_SOURCE_KEY])
    return None


def _write(
    df: DataFrame,
    folder: Location,
    partitioning: DayPartitioning | None,
    by_load: bool = False,
) -> None:
    df, partition_columns = (df, [LOAD_ID]) if by_load else (df.drop(LOAD_ID), [])
    if partitioning:
        df = df.withColumn(partitioning.column, utc_day(partitioning.source))
        partition_columns.append(partitioning.column)
    df.write.options(**_WRITE_OPTIONS).parquet(
        folder.path, partitionBy=partition_columns or None
    )
