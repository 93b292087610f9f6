"""Helpers for building small source tables in tests."""

from __future__ import annotations

from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rxmart.sources.schemas import SCHEMAS

TODAY = date(2025, 8, 24)

_ARROW_TYPES = {
    "array<bigint>": pa.list_(pa.int64()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows) -> None:
    """Write rows (dicts, or tuples of the leading columns) to Parquet. Omitted columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(directory: Path, **tables) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def make_document(
    issued: date | datetime = TODAY,
    doctor=1,
    unit=1,
    patient=None,
    lines=(),
    **overrides,
) -> dict:
    """Build a document spec, signed and of type 1 unless overridden."""
    issued_at = (
        issued if isinstance(issued, datetime) else datetime.combine(issued, time(12))
    )
    fields = {"issued_at": issued_at, "type_code": 1, "signed": "S", **overrides}
    return {
        "own": fields,
        "doctor": doctor,
        "unit": unit,
        "patient": patient,
        "lines": lines,
    }


def build_document_tables(*documents: dict) -> dict[str, list]:
    """Build the document, visit, link and prescription line rows from `make_document` specs."""
    tables = {"issued_documents": [], "visits": [], "prescription_lines": []}
    link_ids = {}
    for row_id, document in enumerate(documents, start=1):
        pair = (document["doctor"], document["unit"])
        link_id = (
            None
            if document["doctor"] is None
            else link_ids.setdefault(pair, len(link_ids) + 1)
        )
        row = {"document_id": row_id, "visit_id": row_id, **document["own"]}
        tables["issued_documents"].append(row)
        tables["visits"].append((row_id, link_id, document["patient"]))
        for text in document["lines"]:
            line_id = len(tables["prescription_lines"])
            tables["prescription_lines"].append((line_id, row["document_id"], text))
    tables["unit_links"] = [(link_id, *pair, "S") for pair, link_id in link_ids.items()]
    return tables
