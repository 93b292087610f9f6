"""Readers for the drug registry export: semicolon-delimited Latin-1 CSV with doubled quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, decode, from_csv

from rxmart.functions.dates import registry_date
from rxmart.functions.text import strip

# Maps each CSV header to its column name, in the export's column order.
HEADER_TO_COLUMN = {
    "TIPO_PRODUTO": "product_type",
    "NOME_PRODUTO": "product_name",
    "DATA_FINALIZACAO_PROCESSO": "process_ended_on",
    "CATEGORIA_REGULATORIA": "regulatory_class",
    "NUMERO_REGISTRO_PRODUTO": "registration_no",
    "DATA_VENCIMENTO_REGISTRO": "expires_on",
    "NUMERO_PROCESSO": "process_no",
    "CLASSE_TERAPEUTICA": "therapeutic_class",
    "EMPRESA_DETENTORA_REGISTRO": "holder",
    "SITUACAO_REGISTRO": "status",
    "PRINCIPIO_ATIVO": "ingredient",
}
DATE_COLUMNS = ("process_ended_on", "expires_on")

_ENCODING = "ISO-8859-1"
_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true"}


def read_registry_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw fields from the CSV files at `path`, selecting columns by header name.

    All files must have the same header. A mismatch fails the read instead of shifting values
    into the wrong columns.
    """
    # Auto-detecting the line separator would also rewrite line breaks inside quoted fields.
    # A fixed `lineSep` leaves a trailing carriage return on each line, which is stripped later.
    df = spark.read.options(**_CSV_OPTIONS).csv(
        str(path), header=True, encoding=_ENCODING, enforceSchema=False, lineSep="\n"
    )
    df = df.toDF(*[header.strip() for header in df.columns])
    missing = [header for header in HEADER_TO_COLUMN if header not in df.columns]
    if missing:
        raise ValueError(f"the registry export at {path} lacks the columns {missing}")
    is_blank_line = df[0].eqNullSafe("\r") & (concat_ws("", "*") == "\r")
    return (
        df.filter(~is_blank_line)
        .select(*HEADER_TO_COLUMN)
        .toDF(*HEADER_TO_COLUMN.values())
    )


def parse_registry_records(records: DataFrame) -> DataFrame:
    """Parse one binary CSV record per row into raw fields, using the export's column order."""
    schema = ", ".join(f"{column} string" for column in HEADER_TO_COLUMN.values())
    fields = from_csv(decode("raw_record", _ENCODING), schema, _CSV_OPTIONS)
    return records.select(fields.alias("fields")).select("fields.*")


def clean_registry(raw: DataFrame) -> DataFrame:
    """Strip all fields and parse dates. Missing text becomes empty; invalid dates become null."""
    stripped = raw.select(
        [strip(column).alias(column) for column in HEADER_TO_COLUMN.values()]
    )
    return stripped.withColumns(
        {column: registry_date(col(column)) for column in DATE_COLUMNS}
    )
