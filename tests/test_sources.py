import csv
import io
import random
from datetime import date

import pytest

from rxmart import JdbcSource, tables
from rxmart.jobs.registry import load_registry_files
from rxmart.sources.ranges import IdRange
from rxmart.sources.registry import (
    HEADER_TO_COLUMN,
    clean_registry,
    parse_registry_records,
)
from tests.awkward import REGISTRY_RECORDS
from tests.comparison import assert_same_rows, connect


def write_export_file(path, *lines, ending="\r\n"):
    path.write_bytes(ending.join(lines).encode("latin-1"))
    return str(path)


def records(spark, lines):
    return spark.createDataFrame(
        [(line.encode("latin-1"),) for line in lines], "raw_record binary"
    )


def test_correctly_quoted_records_round_trip(spark):
    rng = random.Random(9)
    rows = [
        [
            "".join(rng.choices('aç\\";# \t\r\n\xa0', k=rng.randrange(5)))
            for _ in HEADER_TO_COLUMN
        ]
        for _ in range(2000)
    ]

    def serialize_row(row):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, delimiter=";", quoting=quoting).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    parsed_df = parse_registry_records(records(spark, map(serialize_row, rows)))
    assert_same_rows(parsed_df.fillna(""), rows)


def test_record_with_malformed_quoting_yields_one_row(spark):
    # Deliberately corrupted records.
    malformed = ['DRUG;"never closed;x', 'DRUG;a"b;"c"d', '"', "a\nb;c"]
    assert (
        len(clean_registry(parse_registry_records(records(spark, malformed))).collect())
        == 4
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_load_matches_per_record_parsing(spark, store, tmp_path, ending):
    lines = [";" * 10, ";" * 10 + '"quoted; last"', *filter(None, REGISTRY_RECORDS)]
    path = write_export_file(
        tmp_path / "all.csv", ";".join(HEADER_TO_COLUMN), "", *lines, "", ending=ending
    )
    assert load_registry_files(path, store) == len(lines)
    stored_df = store.read(tables.DRUG_REGISTRY)
    expected_df = clean_registry(parse_registry_records(records(spark, lines)))
    assert_same_rows(stored_df.drop("loaded_at"), expected_df)
    assert stored_df.select("loaded_at").dropna().distinct().count() == 1


def test_columns_are_mapped_by_header_and_invalid_export_leaves_table_unchanged(
    store, tmp_path
):
    values = dict.fromkeys(HEADER_TO_COLUMN, "")
    values |= {"NOME_PRODUTO": "Ação", "DATA_VENCIMENTO_REGISTRO": "32027"}
    reordered = {"EXTRA": "x", **dict(reversed(values.items()))}
    valid_path = write_export_file(
        tmp_path / "good.csv", ";".join(reordered), ";".join(reordered.values())
    )
    load_registry_files(valid_path, store)
    with pytest.raises(ValueError, match="PRINCIPIO_ATIVO"):
        load_registry_files(
            write_export_file(tmp_path / "bad.csv", "NOME_PRODUTO", "Other"), store
        )
    stored_df = store.read(tables.DRUG_REGISTRY).select(
        "product_name", "expires_on", "holder"
    )
    assert_same_rows(stored_df, [("Ação", date(2027, 3, 1), "")])


class RecordingJdbcSource(JdbcSource):
    """Fake JDBC source that reads Parquet files and records the options of each request."""

    def __init__(self, parquet_source):
        super().__init__(
            parquet_source.spark, "jdbc:made-up://nowhere", "clinic", connections=2
        )
        self.files, self.requests = parquet_source, []

    def _load(self, **options):
        self.requests.append(options)
        if "query" in options:
            return self.spark.createDataFrame([(1, 9_000_000)], "low int, high int")
        return self.files.table(options["dbtable"].removeprefix("clinic."))


def test_jdbc_read_is_partitioned_by_id_range(awkward_source):
    jdbc_source = RecordingJdbcSource(awkward_source)
    id_range = IdRange(1, 20_000_000)
    df = jdbc_source.id_range("issued_documents", id_range, batch_ids=5_000_000)
    assert_same_rows(df, awkward_source.id_range("issued_documents", id_range))
    assert jdbc_source.requests == [
        {
            "dbtable": "clinic.issued_documents",
            "partitionColumn": "document_id",
            "lowerBound": 1,
            "upperBound": 20_000_000,
            "numPartitions": 4,
        }
    ]


def test_bounds_query_is_pushed_down_for_large_tables(awkward_source):
    jdbc_source = RecordingJdbcSource(awkward_source)
    jdbc_source.table("visits")
    jdbc_source.table("lookups")
    bounds_request, visits_request, lookups_request = jdbc_source.requests
    assert bounds_request == {
        "query": "SELECT MIN(visit_id) AS low, MAX(visit_id) AS high FROM clinic.visits"
    }
    assert (visits_request["partitionColumn"], visits_request["numPartitions"]) == (
        "visit_id",
        5,
    )
    assert lookups_request == {"dbtable": "clinic.lookups"}


class DuckDbJdbcSource(RecordingJdbcSource):
    """Fake JDBC source that runs its queries, which are standard SQL, on DuckDB."""

    def _load(self, **options):
        if "query" not in options:
            return super()._load(**options)
        with connect(self.files.folder) as connection:
            rows = connection.execute(
                options["query"].replace("clinic.", "")
            ).fetchall()
        return self.spark.createDataFrame(rows)


def test_sparse_ids_are_read_in_equi_depth_partitions(source_of):
    ids = [-(2**62), 1, 2, 3, 2**50, 2**62]
    jdbc_source = DuckDbJdbcSource(source_of(visits=[(n,) for n in ids]))
    jdbc_source.id_range("visits", jdbc_source.id_bounds("visits"), batch_ids=2)
    assert jdbc_source.requests[-1]["predicates"] == [
        f"visit_id BETWEEN {-(2**62)} AND 1",
        f"visit_id BETWEEN 2 AND {2**50 - 1}",
        f"visit_id BETWEEN {2**50} AND {2**62}",
        "visit_id IS NULL",
    ]


def test_database_sessions_are_read_only(spark):
    # Placeholder URLs; no connection is opened.
    assert (
        JdbcSource(spark, "jdbc:postgresql://nowhere/db").options["readOnly"] == "true"
    )
    assert (
        "READ ONLY"
        in JdbcSource(spark, "jdbc:mysql://nowhere").options["sessionInitStatement"]
    )
