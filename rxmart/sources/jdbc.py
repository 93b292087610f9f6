"""JDBC source that reads the operational tables directly from the issuing service's database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rxmart.sources.ranges import IDS_PER_BATCH, IdRange
from rxmart.sources.schemas import ID_COLUMNS, SCHEMAS
from rxmart.sources.source import Source

# An id range spanning more batches than this is treated as sparse and partitioned by quantile.
_MAX_UNIFORM_QUERIES = 10_000

# Reader options that make the database session read-only, by JDBC dialect.
_READ_ONLY_OPTIONS = {
    "postgresql": {"readOnly": "true", "readOnlyMode": "always"},
    "mysql": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
    "mariadb": {"sessionInitStatement": "SET SESSION TRANSACTION READ ONLY"},
}


class JdbcSource(Source):
    """A source backed by JDBC tables or views with the declared names and columns.

    Large tables are read with many short range queries on their indexed id, so the database never
    sorts or holds a long-lived cursor. At most `connections` queries run concurrently per table.
    `options` are passed to Spark's JDBC reader, e.g. credentials or `sessionInitStatement`.
    Sessions on PostgreSQL, MySQL and MariaDB are read-only; elsewhere, use a read-only account.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str | None = None,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
    ):
        super().__init__(spark)
        self._prefix = f"{namespace}." if namespace else ""
        self._connections = connections
        self.options = {
            "url": url,
            "fetchsize": "50000",
            "preferTimestampNTZ": "true",
            **_READ_ONLY_OPTIONS.get(url.removeprefix("jdbc:").partition(":")[0], {}),
            **(options or {}),
        }

    def table(self, name: str) -> DataFrame:
        ids = self.id_bounds(name) if name in ID_COLUMNS else None
        return self._scan(name, ids, IDS_PER_BATCH).coalesce(self._connections)

    def id_bounds(self, name: str) -> IdRange | None:
        column = ID_COLUMNS[name]
        query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._prefix}{name}"
        low, high = self._load(query=query).first()
        return None if low is None else IdRange(int(low), int(high))

    def id_range(
        self, name: str, ids: IdRange, batch_ids: int = IDS_PER_BATCH
    ) -> DataFrame:
        # JDBC partition bounds only set the stride; the first and last partitions are open-ended.
        in_range = col(ID_COLUMNS[name]).between(*ids)
        return (
            self._scan(name, ids, batch_ids)
            .filter(in_range)
            .coalesce(self._connections)
        )

    def id_count(self, name: str, ids: IdRange) -> int:
        return int(
            self._load(query=f"SELECT COUNT(*) AS n {self._within(name, ids)}").first()[
                0
            ]
        )

    def _every_nth_id(self, name: str, ids: IdRange, step: int) -> list[int]:
        """Select every `step`-th id in one database index scan, transferring only those ids."""
        column = ID_COLUMNS[name]
        numbered_select = (
            f"SELECT {column} AS id, ROW_NUMBER() OVER (ORDER BY {column}) AS place"
        )
        query = f"SELECT id FROM ({numbered_select} {self._within(name, ids)}) numbered"
        starts = self._load(query=f"{query} WHERE MOD(place - 1, {step}) = 0").collect()
        return sorted({int(start) for (start,) in starts})

    def _within(self, name: str, ids: IdRange) -> str:
        column = ID_COLUMNS[name]
        return (
            f"FROM {self._prefix}{name} WHERE {column} BETWEEN {ids.low} AND {ids.high}"
        )

    def _queries(self, name: str, ids: IdRange, batch_ids: int) -> dict[str, object]:
        column = ID_COLUMNS[name]
        if (num_batches := ids.batches(batch_ids)) <= _MAX_UNIFORM_QUERIES:
            bounds = {"lowerBound": ids.low, "upperBound": ids.high}
            return {"partitionColumn": column, **bounds, "numPartitions": num_batches}
        ranges = ids.legs(
            batch_ids, 1, [ids.low, *self.range_starts(name, ids, batch_ids)[1:]]
        )
        predicates = [f"{column} BETWEEN {low} AND {high}" for low, high in ranges]
        return {"predicates": [*predicates, f"{column} IS NULL"]}

    def _scan(self, name: str, ids: IdRange | None, batch_ids: int) -> DataFrame:
        partition_options = {} if ids is None else self._queries(name, ids, batch_ids)
        df = self._load(dbtable=f"{self._prefix}{name}", **partition_options)
        schema = StructType.fromDDL(SCHEMAS[name])
        return df.select([col(field.name).cast(field.dataType) for field in schema])

    def _load(self, predicates: list[str] | None = None, **options) -> DataFrame:
        if predicates:
            url = self.options["url"]
            table = options["dbtable"]
            return self.spark.read.jdbc(
                url, table, predicates=predicates, properties=self.options
            )
        return self.spark.read.format("jdbc").options(**self.options, **options).load()
