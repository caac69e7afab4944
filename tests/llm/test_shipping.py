"""Check that UDF code is serialized with the tasks, so executors do not need the package installed."""

import inspect
import io
import pickle

import pytest
from pyspark import cloudpickle
from pyspark.sql import udf

from firmlake.llm import jobs

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


class NoFirmlakeUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "firmlake"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_udfs_deserialize_without_firmlake_installed(
    spark, odd_corpus, job, monkeypatch
):
    original_wrap = udf._wrap_function
    captured_udfs = []
    monkeypatch.setattr(
        udf,
        "_wrap_function",
        lambda *args: captured_udfs.append(args[1]) or original_wrap(*args),
    )
    job(spark, odd_corpus)
    assert bool(captured_udfs) == (
        job not in (jobs.exact_duplicates, jobs.repeated_lines, jobs.corpus_mixture)
    )
    for func in captured_udfs:
        NoFirmlakeUnpickler(io.BytesIO(cloudpickle.dumps(func))).load()
