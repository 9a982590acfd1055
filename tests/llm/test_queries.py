"""Tests that every report covers each row of an edge-case corpus and returns no rows for an empty corpus."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import to_records

REPORTS = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.repetition_report,
    queries.shard_assignment,
    queries.exact_duplicates,
    queries.pseudonymised_texts,
    queries.near_duplicates,
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "one"),
    (-(2**63), "one"),
    (2**63 - 1, None),
]
CONFLICTING_COLUMNS = (
    "score",
    "count",
    "size",
    "shard",
    "row",
    "label",
    "kept",
    "ids",
    "batch",
    "digest",
)


def write_corpus(data_dir: Path, n_rows: int) -> str:
    doc_ids, texts = zip(*ROWS)
    labels = [(0, 1, None)[index % 3] for index in range(len(ROWS))]
    extra_columns = {name: ["mine"] * len(ROWS) for name in CONFLICTING_COLUMNS}
    for name, columns in {
        "documents": {"text": texts},
        "labels": {"quality": labels, "toxic": labels},
    }.items():
        pq.write_table(
            pa.table({"doc_id": doc_ids} | columns | extra_columns).slice(0, n_rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("count", [len(ROWS), 0])
@pytest.mark.parametrize("report", REPORTS)
def test_each_row_is_reported_once(spark, tmp_path, report, count):
    report_rows = to_records(report(spark, write_corpus(tmp_path, count)))
    assert Counter(
        row["doc_id"] for row in report_rows if not row.get("start")
    ) == Counter(doc_id for doc_id, _ in ROWS[:count])
