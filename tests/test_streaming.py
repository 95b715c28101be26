"""Streaming results must match a single batch run despite out-of-order input and crashes."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from isobeat.jobs import all_jobs
from isobeat.plans.imports import filter_new_lines
from isobeat.storage.files import Location
from isobeat.storage.scratch import materialize
from isobeat.streaming.records import stream_outcome_changes, filter_new_records
from isobeat.streaming.runner import BATCH_SETTING
from isobeat.warehouse.model import Warehouse
from tests.support import (
    Stop,
    assert_same_rows,
    collect_rows,
    count_shuffled_rows,
    setting,
    stop_before,
    unreadable,
)
from tests.toy_country import incident, make_toy_tables, write_file, write_tables

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    name, spark, toy, tmp_path, monkeypatch
):
    tables = make_toy_tables()
    incidents = tables["street_crimes"]
    readings = tables["station_readings"]
    random.Random(1).shuffle(incidents)
    initial_inputs = {
        "street_crimes": incidents[0::4],
        "station_readings": readings[0::2],
    }
    data_dir = write_tables(tmp_path, tables | initial_inputs)
    write_file(data_dir, "station_readings", readings[1::2], "second")
    write_file(data_dir, "street_crimes", incidents[1::4], "second")

    def run_stream():
        with setting(spark, BATCH_SETTING, "1"):
            return all_jobs()[name](spark, data_dir, str(tmp_path / "out"))

    run_stream()

    # Crash one micro-batch before the table commit, then again before Spark's checkpoint commit.
    write_file(data_dir, "street_crimes", incidents[2::4] + incidents[3::4], "late")
    with stop_before(Location, "create_text"), pytest.raises(StreamingQueryException):
        run_stream()
    original_create_text = Location.create_text

    def commit_then_crash(file, text):
        original_create_text(file, text)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", commit_then_crash)
        run_stream()

    assert_same_rows(run_stream(), toy.table(name))


def test_late_record_retracts_change_without_rewriting_other_rows(spark, tmp_path):
    def make_record(ref, day, outcome):
        received_at = datetime(2015, 1, day, tzinfo=UTC)
        return incident(
            crime_ref=f"r{ref}", last_outcome_category=outcome, received_at=received_at
        )

    records = [
        make_record(ref, *event) for ref in range(500) for event in [(1, "a"), (2, "b")]
    ]
    job = (
        spark,
        write_tables(tmp_path, {"street_crimes": records}),
        str(tmp_path / "out"),
    )
    assert stream_outcome_changes(*job).count() == 500
    write_file(
        tmp_path,
        "street_crimes",
        [make_record(7, 1, "b"), make_record(8, 3, "c")],
        "late",
    )
    arrivals_df = Warehouse(*job).table("stream", "outcome_arrivals").read()
    affected_buckets = collect_rows(
        arrivals_df.filter("crime_ref IN ('r7', 'r8')"), "key_bucket"
    )
    unaffected_files = [
        f
        for f in arrivals_df.inputFiles()
        if not any(f"bucket={b}/" in f for (b,) in affected_buckets)
    ]
    with unreadable(
        [*unaffected_files, *spark.table("out_stream.outcome_changes").inputFiles()]
    ):
        changes_df = stream_outcome_changes(*job)
    assert_same_rows(spark.table("out_stream.outcome_changes"), changes_df)
    assert_same_rows(
        Warehouse(*job).table("stream", "outcome_changes").read(), changes_df
    )

    affected_df = changes_df.filter("crime_ref IN ('r7', 'r8')").drop("changed_at")
    assert (
        collect_rows(affected_df) == [("r8", 1, "a", "b"), ("r8", 2, "b", "c")]
        and changes_df.count() == 500
    )
    assert (
        Warehouse(*job).table("stream", "outcome_changes").read("batch-1").count() == 4
    )


def test_small_batch_does_not_shuffle_stored_rows(spark):
    def make_df(*bounds):
        columns = (
            "string(id) crime_ref",
            "2014 year",
            "1 month",
            "string(id div 9) file_name",
        )
        return materialize(spark.range(*bounds).selectExpr(*columns, "id line_no"))

    stored_df = make_df(50_000)
    batch_df = make_df(49_998, 50_001)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for new_df in (
            filter_new_records(batch_df, stored_df),
            filter_new_lines(batch_df, batch_df, stored_df),
        ):
            assert collect_rows(new_df, "line_no") == [(50_000,)]
            assert 0 < count_shuffled_rows(new_df) < 20
