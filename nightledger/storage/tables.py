"""Tables stored as immutable Parquet directories, each containing rows from one partition."""

from collections.abc import Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.relational import create_empty_df, union_all
from nightledger.operators.sieve import may_match
from nightledger.session import is_broadcastable
from nightledger.storage.files import Folder

UNPARTITIONED = "0"

# Partition IDs, either listed explicitly or as a ``range``.
Partitions = Collection[int]


class StoredTable(NamedTuple):
    """Table metadata: the schema, the SQL ``partition`` expression and the data locations.

    ``folders`` holds (partition ID, path) pairs. A table may also include an externally written
    ``adopted`` directory, excluding its rows that match any of the ``replaced`` predicates.
    """

    schema: str
    partition: str = UNPARTITIONED
    folders: tuple[tuple[int, str], ...] = ()
    adopted: str | None = None
    replaced: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, fields: dict) -> "StoredTable":
        """Rebuild a table from its JSON-decoded ``_asdict()`` output."""
        folders = tuple(map(tuple, fields["folders"]))
        replaced = tuple(fields["replaced"])
        return cls(**fields)._replace(folders=folders, replaced=replaced)

    @classmethod
    def write(cls, rows: DataFrame, location: str, partition: str) -> "StoredTable":
        """Write ``rows`` to new directories under ``location`` and return the table metadata."""
        output_dir = f"{location}/{uuid4().hex}"
        schema = ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
        if partition == UNPARTITIONED:
            rows.write.parquet(output_dir)
            return cls(schema, partition, ((0, output_dir),))
        rows.selectExpr("*", f"{partition} AS part").write.partitionBy("part").parquet(
            output_dir
        )
        dir_names = Folder(rows.sparkSession, output_dir).folder_names()
        folders = (
            (int(name.removeprefix("part=")), f"{output_dir}/{name}")
            for name in dir_names
        )
        return cls(schema, partition, tuple(folders))

    @property
    def partitions(self) -> set[int]:
        """The IDs of the partitions that have a data directory."""
        return {partition_id for partition_id, _ in self.folders}

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data directories. This is a metadata-only check."""
        return not (self.folders or self.adopted)

    def read(
        self, spark: SparkSession, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read the table, pruning to ``partitions`` if given."""
        paths = [
            path
            for partition_id, path in self.folders
            if partitions is None or partition_id in partitions
        ]
        dfs = [spark.read.schema(self.schema).parquet(*paths)] if paths else []
        if self.adopted:
            conditions = [f"NOT ({condition})" for condition in self.replaced]
            conditions += [] if partitions is None else [self.within(partitions)]
            external_df = spark.read.schema(self.schema).parquet(self.adopted)
            dfs.append(
                external_df.where(" AND ".join(conditions))
                if conditions
                else external_df
            )
        return union_all(dfs) if dfs else create_empty_df(spark, self.schema)

    def without(self, partitions: Partitions) -> "StoredTable":
        """Return a copy of the table metadata that excludes ``partitions``."""
        remaining_folders = tuple(
            entry for entry in self.folders if entry[0] not in partitions
        )
        replaced = {*self.replaced, self.within(partitions)} if self.adopted else ()
        return self._replace(
            folders=remaining_folders, replaced=tuple(sorted(replaced))
        )

    def within(self, partitions: Partitions) -> str:
        """Build a SQL predicate that matches rows in ``partitions``."""
        if not partitions:
            return "false"
        if isinstance(partitions, range):
            return f"{self.partition} BETWEEN {partitions[0]} AND {partitions[-1]}"
        return f"{self.partition} IN ({', '.join(map(str, sorted(partitions)))})"


def partitions_of(rows: DataFrame, partition: str) -> set[int]:
    """Collect the partition IDs of ``rows``. They are months or days, so the result is small."""
    return {
        partition_id
        for (partition_id,) in rows.selectExpr(partition).distinct().collect()
    }


def read_with_corrections(
    spark: SparkSession,
    table: StoredTable,
    corrections: StoredTable,
    partitions: Partitions | None,
) -> DataFrame:
    """Merge ``corrections`` into ``table`` on read, using their first column as the key.

    Corrections are partitioned by ``stored_in``, the partition of the row they replace. Only
    candidate matches in those partitions are shuffled, and nothing is shuffled if the correction
    keys are small enough to broadcast. The result includes the ``stored_in`` column.
    """
    corrections_df = corrections.read(spark)
    key = corrections_df.columns[0]
    if corrections.is_blank:
        unchanged_df = table.read(spark, partitions)
    elif is_broadcastable(corrections_df.select(key)):
        unchanged_df = table.read(spark, partitions).join(corrections_df, key, "anti")
    else:
        affected_partitions = {
            p for p in corrections.partitions if partitions is None or p in partitions
        }
        unaffected_df = table.without(affected_partitions).read(spark, partitions)
        affected_df = table.read(spark, affected_partitions)
        is_candidate = may_match(corrections_df.select(key), stored=False)
        false_positives_df = affected_df.where(is_candidate).join(
            corrections_df, key, "anti"
        )
        unchanged_df = union_all(
            [unaffected_df, affected_df.where(~is_candidate), false_positives_df]
        )
    base_df = unchanged_df.selectExpr("*", f"{table.partition} AS stored_in")
    return base_df.union(
        corrections_df
        if partitions is None
        else corrections_df.where(table.within(partitions))
    )
