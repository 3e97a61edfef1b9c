"""Shared test helpers for the corpus operators."""

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarflow.llm.tables import SCHEMAS

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def find_reference_spans(text: str | None, rules: Rules) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) of each Python ``re`` match that passes its rule's validator."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_report_matches(report: DataFrame, docs: pa.Table, rules: Rules) -> None:
    """Assert that a scan report's counts, digests and spans exactly match ``find_reference_spans``."""
    expected = []
    for doc in docs.to_pylist():
        spans = find_reference_spans(doc["text"], rules)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert report.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in rules),
        "base_sha256",
        "spans",
    ]
    assert sorted(report.collect()) == sorted(expected)
    assert any(serialized for *_, serialized in expected)
