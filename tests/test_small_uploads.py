"""Test that a task coalesces many small uploads into a few Arrow batches to reduce transfers."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq

from tilth.sources.file_tasks import scan_pieces


def test_coalesces_small_files_into_shared_record_batches():
    buffer = io.BytesIO()
    pq.write_table(pa.table({"value": [1.0] * 100}), buffer)
    split_template = {
        "content": buffer.getvalue(),
        "size": len(buffer.getvalue()),
        "piece": 0,
        "pieces": 1,
    }
    paths = [f"{index}.parquet" for index in range(150)]
    file_splits = pa.RecordBatch.from_pylist(
        [split_template | {"path": path} for path in paths]
    )
    schema = pa.schema(
        {
            "path": pa.string(),
            "value": pa.float64(),
            "finding": pa.struct({"rows_read": pa.int64()}),
        }
    )

    batches = list(scan_pieces([file_splits], schema, check_pages=True, accepted={}))
    assert [len(batch) for batch in batches] == [10_000, 5_150]
    expected_rows = [
        {"path": path, "value": 1.0, "finding": None}
        for path in paths
        for _ in range(100)
    ]
    expected_findings = [
        {"path": path, "value": None, "finding": {"rows_read": 100}} for path in paths
    ]
    assert (
        pa.Table.from_batches(batches).to_pylist() == expected_rows + expected_findings
    )
