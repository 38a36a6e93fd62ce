"""Tests for running corpus jobs from the command line."""

from cabgrid.llm.__main__ import JOBS, main
from tests.llm.support import make_doc, documents


def test_job_writes_output(spark, tmp_path):
    documents(spark, [make_doc(1, "MIT License")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_licenses", str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").first().labels == "mit"
    assert len(JOBS) == 10
