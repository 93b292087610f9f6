"""Post-load data quality checks: mart summaries and reconciliation against the source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
)

from rxmart import tables
from rxmart.functions.numbers import zero_if_null, row_hash, total
from rxmart.markers import ALL_STATES
from rxmart.mart import Mart
from rxmart.operators.constraints import count_violations
from rxmart.operators.merge import create_literal_df, union_by_name
from rxmart.operators.ranking import top_k
from rxmart.plans import LiveMart
from rxmart.plans.documents import DOCUMENTS
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.sources import Source
from rxmart.sources.ranges import IDS_PER_BATCH, batch_number
from rxmart.sources.schemas import SOURCE_RULES
from rxmart.storage import Store, Table
from rxmart.storage.figures import CONTROL_TOTAL, ROWS, violations

MAIN_TABLES = (
    *tables.DIMENSIONS,
    tables.DOCUMENTS_DAILY,
    tables.DOCTOR_DAILY,
    tables.SPECIALTY_DAILY,
    tables.SIGNUPS_DAILY,
    tables.DOCTOR_CENSUS,
)


def summarise_daily_fact(mart: Mart, states: int = 5) -> DataFrame:
    """Return the daily fact's size and date range, overall (position 0) and for the top states."""
    fact = mart.table(tables.DOCUMENTS_DAILY)
    aggs = [
        total("documents"),
        count("*").alias("fact_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ]
    overall = fact.agg(lit(0).alias("position"), lit(ALL_STATES).alias("state"), *aggs)
    top_states = top_k(
        fact.groupBy("state").agg(*aggs), [desc("documents"), "state"], states
    )
    return overall.unionByName(top_states)


def get_table_status(
    mart: Mart, tables_to_check: Iterable[Table] = MAIN_TABLES, recount: bool = True
) -> DataFrame:
    """Return each table's row count and, where defined, its control total.

    If `recount` is false, a table is scanned only if no metrics were recorded at write time.
    """

    def get_status(table: Table) -> DataFrame:
        if metrics := not recount and mart.figures(table):
            row = (table.name, metrics[ROWS], metrics.get(CONTROL_TOTAL))
            schema = "table_name string, row_count bigint, control_total bigint"
            return create_literal_df(mart.spark, [row], schema)
        control_total_sql = table.rules and table.rules.control_total
        return mart.table(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            expr(
                f"coalesce({control_total_sql}, 0)"
                if control_total_sql
                else "bigint(NULL)"
            ).alias("control_total"),
        )

    return union_by_name(map(get_status, tables_to_check))


def get_observed_violations(
    store: Store, tables_to_check: Iterable[Table]
) -> DataFrame:
    """Return the counts of null and invalid values recorded at write time.

    A table is scanned only if its last full overwrite used different rules.
    """
    violation_rows = []
    for table in tables_to_check:
        version = store.published(table)
        metrics = version.figures or table.rules.measure(version.read())
        violation_rows += [
            (table.name, *violation) for violation in violations(metrics)
        ]
    schema = "table_name string, rule string, column_names string, violations bigint"
    return create_literal_df(store.spark, violation_rows, schema)


def get_pool_totals(mart: Mart) -> DataFrame:
    """Return one row with the count of stored pools and their total available and used numbers."""
    pools = mart.table(tables.NUMBER_POOL)
    return pools.agg(count("*").alias("pools"), total("available"), total("used"))


def reconcile_documents(source: Source, mart: Mart) -> DataFrame:
    """Compare daily fact and source counts in one row; `difference` is 0 after a correct load.

    `documents_with_unit` is the number of documents that match a known care unit.
    """
    source_documents = LiveMart(source).rows(DOCUMENTS, "known_unit_id")
    fact_total = (
        mart.rows(tables.DOCUMENTS_DAILY, "documents").agg(total("documents")).scalar()
    )
    source_counts = source_documents.agg(
        count("*").alias("source_documents"),
        count("known_unit_id").alias("documents_with_unit"),
    )
    return source_counts.withColumn("fact_documents", fact_total).select(
        "source_documents",
        "fact_documents",
        (col("fact_documents") - col("source_documents")).alias("difference"),
        "documents_with_unit",
    )


def emission_drift(
    live: LiveMart,
    mart: Mart,
    batch_ids: int = IDS_PER_BATCH,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Compare the per-document fact with the source row by row, counting mismatches per id batch.

    A row is `missing` if only the source has it, `outdated` if it differs, and `leftover` if only
    the fact has it. Drift in older batches is outside the incremental load's lookback window and
    indicates that a full load is needed.
    """
    content_hash = row_hash(tables.EMISSIONS.columns[1:])
    expected, actual = (
        side.rows(tables.EMISSIONS, *tables.EMISSIONS.columns, scope=scope).select(
            "document_id", content_hash.alias(name)
        )
        for name, side in (("due", live), ("held", mart))
    )
    return (
        expected.join(actual, "document_id", "full")
        .groupBy(batch_number(col("document_id"), batch_ids))
        .agg(
            count("due").alias("documents"),
            count_if(isnull("held")).alias("missing"),
            count_if(col("due") != col("held")).alias("outdated"),
            count_if(isnull("due")).alias("leftover"),
        )
    )


def specialty_attribution(source: Source, mart: Mart) -> DataFrame:
    """Report how much the specialty fact over- or undercounts documents, as `measure` and `total`.

    The histogram of specialties per visit shows why the fact uses the doctor's specialty entries
    instead: a visit can list dozens of specialties, or none.
    """
    baseline_counts = mart.rows(tables.DOCUMENTS_DAILY, "documents").toDF("plain")
    attributed_counts = mart.rows(tables.SPECIALTY_DAILY, "documents").toDF(
        "attributed"
    )
    documents = zero_if_null(F.sum("plain"))
    specialty_documents = zero_if_null(F.sum("attributed"))
    totals = union_by_name([baseline_counts, attributed_counts]).agg(
        documents.alias("documents"),
        specialty_documents.alias("specialty_documents"),
        (specialty_documents - documents).alias("difference"),
    )
    specialty_count = zero_if_null(array_size(array_compact("specialty_ids"))).alias(
        "listed"
    )
    histogram = source.table("visits").groupBy(specialty_count).count()
    return totals.unpivot([], None, "measure", "total").union(
        histogram.select(
            concat(lit("visits_with_"), col("listed").cast("string")), "count"
        )
    )


def count_source_violations(source: Source) -> DataFrame:
    """Return one row per rule in `SOURCE_RULES` with the number of rows that violate it."""
    return union_by_name(
        count_violations(source.table(name), **rules).select(
            lit(name).alias("table_name"), "*"
        )
        for name, rules in SOURCE_RULES.items()
    )
