"""Expected output schema of each job: the column names, order and types that downstream consumers rely on."""

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pollhouse.plans.registry import JOBS

RESULT_COLUMNS = dict(
    re.findall(
        r"(?m)^(\w+): (.+(?:\n .+)*)", Path(__file__).with_suffix(".txt").read_text()
    )
)


def run_job(job_name: str, spark: SparkSession, *folders: str) -> DataFrame:
    """Run a job and assert that its output matches the expected schema."""
    result_df = JOBS[job_name](spark, *folders)
    assert result_df.dtypes == [
        tuple(column.split()) for column in RESULT_COLUMNS[job_name].split(",")
    ], result_df.dtypes
    return result_df
