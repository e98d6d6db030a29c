"""Check each job's output schema against the expected column names, order and types."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from deskmart.jobs import all_jobs
from deskmart.session import clone_session
from tests.support import STRESS_CONF, append_input_tables, records

JOBS = all_jobs()
CONF_BY_DATASET = {"sample": {}, "awkward": STRESS_CONF, "empty": {}}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


class JobResult(NamedTuple):
    rows: list[dict]
    columns: str


@pytest.fixture(scope="module")
def inputs(sample_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": append_input_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, inputs):
    """Run the selected cases concurrently and yield their futures, since one small job leaves most cores idle."""

    def run_job(job, dataset):
        result_df = JOBS[job](
            clone_session(spark, CONF_BY_DATASET[dataset]), inputs[dataset]
        )
        return JobResult(records(result_df), ", ".join(map(" ".join, result_df.dtypes)))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["job"], params["tables"]) for params in selected_params
    )
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_job_output_matches_expected_schema(runs, job, tables):
    assert runs[job, tables].result().columns == EXPECTED_COLUMNS[job]
