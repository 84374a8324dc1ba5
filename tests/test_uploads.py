"""Tests for auditing and ingesting upload folders, checked against a pure-Python reference implementation."""

from __future__ import annotations

import io
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import explode, map_keys

from tests import brute_force, samples
from tests.compare import rows_of
from tests.samples import reading, write_upload, utc
from tilth import Location, Store, ingest, run_job
from tilth.plans.ingest import IngestCounts
from tilth.plans.run import write_outputs
from tilth.queries import uploads
from tilth.sources import file_tasks
from tilth.sources.archive import SNAPSHOT_SCHEMA
from tilth.sources.inspection import validate_files
from tilth.sources.loading import with_extra_columns
from tilth.sources.uploads import (
    SPLIT_BYTES_CONF,
    plan_file_splits,
    list_candidates,
    restore_snapshot,
)


def test_schema_gate(spark, archive):
    expected = [
        (
            (file.path, True, ",".join(file.missing), not file.missing)
            if file.footer
            else (file.path, False, None, False)
        )
        for file in brute_force.list_candidate_files(archive)
    ]
    assert rows_of(uploads.schema_gate(spark, archive)) == Counter(expected)


def test_file_quarantine(spark, archive):
    expected = [
        (file.path, *file.verdict, file.num_rows)
        for file in brute_force.list_candidate_files(archive)
    ]
    assert {row[2] for row in expected} == {
        None,
        "unreadable",
        "missing_columns",
        "empty",
        "bad_type",
    }
    assert rows_of(uploads.file_quarantine(spark, archive)) == Counter(expected)


def test_ingest_metrics(spark, archive):
    expected = brute_force.ingest_counts(brute_force.list_candidate_files(archive))
    assert uploads.ingest_metrics(spark, archive).collect() == [expected]


def test_schema_drift(spark, archive):
    files_by_column_type = defaultdict(list)
    for file in brute_force.list_candidate_files(archive):
        for name in file.footer.schema_arrow.names if file.footer else []:
            files_by_column_type[
                name, file.kind(name).replace("decimal", "other")
            ].append(file)
    expected = [
        (
            name,
            type_category,
            name in brute_force.READING_COLUMNS,
            len(files),
            sum(file.footer.metadata.num_rows for file in files),
            min(file.arrived_at for file in files),
            max(file.arrived_at for file in files),
        )
        for (name, type_category), files in files_by_column_type.items()
    ]
    assert rows_of(uploads.schema_drift(spark, archive)) == Counter(expected)


def test_type_issues(spark, archive):
    expected = []
    for file in brute_force.list_candidate_files(archive):
        if file.table is None or file.missing:
            continue
        timestamps = file.table["timestamp"].drop_null()
        if file.kind("timestamp") == "text":
            if invalid_count := sum(
                brute_force.parse_time(text) is None for text in timestamps.to_pylist()
            ):
                expected.append(
                    (file.path, "timestamp", "Invalid timestamp format", invalid_count)
                )
        elif file.kind("timestamp") != "timestamp":
            expected.append(
                (file.path, "timestamp", "Invalid timestamp format", len(timestamps))
            )
        for name, label in (("value", "Value"), ("battery_level", "Battery level")):
            if not file.is_numeric(name):
                expected.append(
                    (
                        file.path,
                        name,
                        f"{label} column is not numeric",
                        len(file.table[name].drop_null()),
                    )
                )
    assert rows_of(uploads.type_issues(spark, archive)) == Counter(expected)


def test_ingest_landing(spark, archive):
    expected = [
        (file.path, *values, str(extras["farm"]) if "farm" in extras else None)
        for file in brute_force.list_loaded_files(archive)
        for values, extras in file.rows()
    ]
    assert rows_of(uploads.ingest_landing(spark, archive)) == Counter(expected)


def test_union_batches(spark, archive):
    result = uploads.union_batches(spark, archive)
    files = brute_force.list_loaded_files(archive)
    expected = [
        (file.path, *values, extras.get("signal_dbm"))
        for file in files
        for values, extras in file.rows()
    ]
    assert rows_of(
        result.select("path", *brute_force.READING_COLUMNS, "signal_dbm")
    ) == Counter(expected)
    expected_keys = Counter(
        (name,) for file in files for _, extras in file.rows() for name in extras
    )
    assert rows_of(result.select(explode(map_keys("extras")))) == expected_keys


def test_incremental_ingest(spark, archive):
    ledger = spark.read.parquet(f"{archive}/ingest_ledger.parquet").collect()
    ingested_paths = {entry.path for entry in ledger}
    next_batch_id = max(entry.batch_id for entry in ledger) + 1
    expected = [
        (file.path, file.num_rows, next_batch_id)
        for file in brute_force.list_loaded_files(archive)
        if file.path not in ingested_paths
    ]
    assert rows_of(uploads.incremental_ingest(spark, archive)) == Counter(expected)


def test_missing_input_dir_produces_no_batch(spark, settings):
    store = Store(spark, settings.output_dir)
    result = ingest(store, settings.input_dir)
    assert (result.batch, result.counts) == (None, IngestCounts(0, 0, 0, 0))
    assert store.raw.read().isEmpty()


def test_quarantined_files_are_retried_and_ingested_files_are_not_reloaded(
    spark, settings
):
    store = Store(spark, settings.output_dir)
    input_dir = settings.input_dir
    write_upload(input_dir, "good.parquet", [reading(value=1.0)])
    write_upload(input_dir, "empty.parquet", [])
    Path(input_dir, "broken.parquet").write_bytes(b"PAR1")
    assert ingest(store, input_dir, run_time=utc(2024, 1, 2)).counts == IngestCounts(
        1, 1, 1, 0
    )
    assert set(rows_of(store.quarantine.read().drop("error"))) == {
        ("broken.parquet", "failed", "unreadable", None),
        ("empty.parquet", "skipped", "empty", 0),
    }

    for name, value in (("good", 2.0), ("empty", 3.0), ("broken", 4.0)):
        write_upload(input_dir, f"{name}.parquet", [reading(value=value)])
    assert ingest(store, input_dir, run_time=utc(2024, 1, 3)).counts == IngestCounts(
        2, 2, 0, 0
    )
    assert store.quarantine.read().isEmpty()
    assert sorted(store.raw.read().select("value", "batch_id").collect()) == [
        (1.0, 1),
        (3.0, 2),
        (4.0, 2),
    ]
    assert sorted(rows_of(store.progress.ledger.read()).elements()) == [
        ("broken.parquet", utc(2024, 1, 3), 2),
        ("empty.parquet", utc(2024, 1, 3), 2),
        ("good.parquet", utc(2024, 1, 2), 1),
    ]


def test_extra_columns_preserve_names_and_cast_to_requested_types(spark, settings):
    store = Store(spark, settings.output_dir)
    input_dir = settings.input_dir
    write_upload(
        input_dir,
        "a.parquet",
        [reading(value=1.0)],
        dbm=[-70],
        gain=[1],
        Value=["x"],
        **{"row no.": [True]},
    )
    write_upload(
        input_dir,
        "b.parquet",
        [reading(value=2.0)],
        gain=[0.1],
        seen=[utc(2024, 1, 1)],
        extras=["y"],
        path=["z"],
    )
    ingest(store, input_dir)
    write_upload(
        input_dir,
        "c.parquet",
        [reading(value=3.0), reading(value=4.0)],
        dbm=["weak", None],
    )
    ingest(store, input_dir)

    stored_df = with_extra_columns(
        store.raw.read(), {"dbm": "int", "gain": "double"}
    ).orderBy("value")
    assert stored_df.select("extras", "dbm", "gain").collect() == [
        ({"Value": "x", "dbm": "-70", "gain": "1", "row no.": "true"}, -70, 1.0),
        (
            {
                "extras": "y",
                "gain": "0.1",
                "path": "z",
                "seen": "2024-01-01 00:00:00.000000",
            },
            None,
            0.1,
        ),
        ({"dbm": "weak"}, None, None),
        (None, None, None),
    ]


def test_upload_with_thousands_of_columns_does_not_widen_table_schema(spark, settings):
    extras = {f"c{i}": [i, None] for i in range(3000)}
    write_upload(settings.input_dir, "wide.parquet", [reading()] * 2, **extras)
    assert run_job(spark, settings).rows_processed == 2
    stored_df = spark.read.parquet(f"{settings.output_dir}/readings")
    assert len(stored_df.columns) == 17
    assert stored_df.dropna().first().extras == {
        name: str(values[0]) for name, values in extras.items()
    }


def test_run_decodes_each_file_once(spark, settings, tmp_path, monkeypatch):
    log_path = tmp_path / "decoded"
    original_read = file_tasks._read

    # Task functions are pickled by value, so this patch also reaches the executors.
    def read_and_log(file, split):
        with log_path.open("a") as log_file:
            log_file.write(f"{split['path']} ")
        return original_read(file, split)

    monkeypatch.setattr(file_tasks, "_read", read_and_log)
    for name in ("a.parquet", "b.parquet"):
        write_upload(settings.input_dir, name, [reading()])
    run_job(spark, settings)
    assert sorted(log_path.read_text().split()) == ["a.parquet", "b.parquet"]


@pytest.mark.parametrize("sound_reads", [None, 0, 1])
def test_storage_timeout_fails_run_without_quarantining_files(
    spark, settings, monkeypatch, sound_reads
):
    content = write_upload(settings.input_dir, "a.parquet", [reading()]).read_bytes()

    class FlakyFile(io.BytesIO):
        def __init__(self, path):
            if sound_reads is None:
                raise TimeoutError("made-up timeout")
            super().__init__(content)
            self.reads_left = sound_reads

        def size(self):
            return len(content)

        def read(self, size):
            self.reads_left -= 1
            if self.reads_left < 0:
                raise OSError("made-up timeout")
            return super().read(size)

    original_open = file_tasks._open
    flaky_fs = SimpleNamespace(open_input_file=FlakyFile)
    store = Store(spark, settings.output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="a.parquet could not be"
    ):
        patch.setattr(
            file_tasks,
            "_open",
            lambda split, _: original_open(split, lambda folder: (flaky_fs, "")),
        )
        ingest(store, settings.input_dir)
    assert not store.quarantine.exists()


def test_folder_listing_yields_batches_lazily(tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "_ROWS_PER_BATCH", 2)
    paths = [tmp_path / str(i) for i in range(5)]
    for path in paths:
        path.touch()
    batches = file_tasks.list_folders(
        [pa.record_batch({"folder": [f"file:{tmp_path}"]})],
        pa.schema({"size": "int64"}),
    )
    assert next(batches)["size"].to_pylist() == [0, 0]
    for path in paths:
        path.write_bytes(b"grown")
    assert [batch["size"].to_pylist() for batch in batches] == [[5, 5], [5]]


def test_ingest_accepts_extra_columns_with_unusual_types_and_extreme_values(
    spark, settings
):
    extras = {
        "raw.bytes": pa.array([b"\xff\x00"]),
        "fixed": pa.array([b"0123456789abcdef"], pa.binary(16)),
        "id": pa.array([b"0123456789abcdef"], pa.uuid()),
        "nested": pa.array([{"at": utc(2024, 1, 1), "tags": ["a"]}]),
        "pairs": pa.array([[("k", 1)]], pa.map_(pa.string(), pa.int8())),
        "times": pa.array([[2**62]], pa.list_(pa.timestamp("ms"))),
        "far_instant": pa.array([2**62], pa.timestamp("ms", "UTC")),
        "far_date": pa.array([2**31 - 1], pa.date32()),
        "clock": pa.array([1], pa.time64("ns")),
        "uptime": pa.array([2**62], pa.duration("s")),
        "huge": pa.array([2**64 - 1], pa.uint64()),
        "wide": pa.array([Decimal(10) ** 50], pa.decimal256(60, 0)),
        "half": pa.array([1.5]).cast(pa.float16()),
        "": pa.array(["nameless"]),
    }
    write_upload(
        settings.input_dir, "a.parquet", [reading()], nothing=pa.nulls(1), **extras
    )
    out_of_range_table = samples.make_arrow_table([reading()]).set_column(
        1, "timestamp", pa.array([2**62], pa.timestamp("ms"))
    )
    duplicate_column_table = samples.make_arrow_table([reading()]).append_column(
        "value", [[1.0]]
    )
    for name, table in (
        ("far off", out_of_range_table),
        ("twice", duplicate_column_table),
    ):
        Path(settings.input_dir, f"{name}.parquet").write_bytes(
            samples.to_parquet_bytes(table)
        )

    store = Store(spark, settings.output_dir)
    assert ingest(store, settings.input_dir).counts == IngestCounts(3, 3, 0, 0)
    raw_df = store.raw.read()
    stored_extras = dict(raw_df.select(explode("extras")).collect())
    assert stored_extras.keys() == {*extras, "value'"} and all(stored_extras.values())
    assert stored_extras["huge"] == str(2**64 - 1)
    assert (
        brute_force.parse_time(
            raw_df.where("path = 'far off.parquet'").first().timestamp
        )
        is None
    )


def test_large_file_is_split_across_tasks_and_fails_atomically(
    spark, settings, set_conf
):
    set_conf(SPLIT_BYTES_CONF, 2000)
    input_dir = Path(settings.input_dir)
    input_dir.mkdir()
    content = samples.make_edge_case_uploads()["row groups.parquet"]
    (input_dir / "sound.parquet").write_bytes(content)
    # Corrupt only the first page of the last row group.
    offset = (
        brute_force.Upload("", utc(2024, 1, 1), content)
        .footer.metadata.row_group(8)
        .column(0)
        .dictionary_page_offset
    )
    (input_dir / "damaged.parquet").write_bytes(
        content[:offset] + b"\xff" * 20 + content[offset + 20 :]
    )

    splits = plan_file_splits(list_candidates(Location(spark, str(input_dir))))
    assert splits.count() > 8 and splits.rdd.getNumPartitions() > 1
    store = Store(spark, settings.output_dir)
    assert ingest(store, str(input_dir)).counts == IngestCounts(1, 900, 1, 0)
    assert (
        store.raw.read().count()
        == store.raw.read().select("timestamp").distinct().count()
        == 900
    )


def test_retry_fails_on_changed_input_file_until_full_rebuild(spark, settings):
    write_upload(settings.input_dir, "a.parquet", [reading()])
    write_outputs(Store(spark, settings.output_dir), settings)
    write_upload(settings.input_dir, "a.parquet", [reading(), reading(value=1.0)])
    with pytest.raises(RuntimeError, match="a.parquet of batch 1 has changed"):
        run_job(spark, settings)
    assert run_job(spark, settings, incremental=False).counts == IngestCounts(
        1, 2, 0, 0
    )


def test_special_characters_in_folder_name_are_treated_literally(spark, tmp_path):
    input_dir = tmp_path / "50% [new] uploads"
    write_upload(input_dir, "a.parquet", [reading()])
    validation_df = validate_files(list_candidates(Location(spark, str(input_dir))))
    assert validation_df.select("path", "status").collect() == [("a.parquet", "loaded")]


def test_snapshot_is_restored_byte_for_byte(spark, folder):
    files = {"a.gz": b"not compressed", "deep/er/b": b"", "c.parquet": b"PAR1"}
    restore_snapshot(
        samples.make_dataframe(
            spark, [(p, utc(2024, 1, 1), c) for p, c in files.items()], SNAPSHOT_SCHEMA
        ),
        folder,
    )
    root = Path(folder.path)
    assert {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    } == files


def test_restore_snapshot_rejects_path_traversal(spark, folder):
    snapshot = samples.make_dataframe(
        spark, [("../outside.parquet", utc(2024, 1, 1), b"")], SNAPSHOT_SCHEMA
    )
    with pytest.raises(PythonException, match="does not lie below"):
        restore_snapshot(snapshot, folder / "uploads")
    assert not (folder / "outside.parquet").exists()
