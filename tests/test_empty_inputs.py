"""Check that every job runs before any data has been loaded into the warehouse."""

from concurrent.futures import ThreadPoolExecutor

from isobeat.definitions import definitions
from isobeat.jobs import all_jobs
from tests.support import ExpectedResults, assert_same_rows
from tests.toy_country import write_tables

FILE_IMPORT_JOBS = ("import_station_files", "import_lookup_files")


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    expected = ExpectedResults(data_dir)
    job_names = [name for name in all_jobs() if name not in FILE_IMPORT_JOBS]
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: all_jobs()[name](spark, data_dir).toArrow(), job_names
        )
        for name, actual in zip(job_names, results):
            if name in definitions():
                assert_same_rows(actual, expected.table(name))
            elif name == "apply_sheet_revisions":
                assert actual["row_count"].to_pylist() == [0] * 32
            else:
                assert actual.num_rows == 0, name
