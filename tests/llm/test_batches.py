"""Tests for the memory a Python worker retains after a task finishes."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, with_text_results

# Runs a pickled task in a new process and prints the increase in anonymous RSS, in kB.
WORKER_SCRIPT = """
import pickle, re, sys
import pyarrow as pa

def held():
    return int(re.search("RssAnon:(.*)kB", open("/proc/self/status").read())[1])

task = pickle.load(sys.stdin.buffer)
pa.array([0])
before = held()
task()
print(held() - before)
"""


@pytest.mark.parametrize("by_batch", [True, False])
def test_worker_releases_freed_memory_to_os(spark, monkeypatch, by_batch):
    def allocate_arrays(_):
        arrays = [pa.repeat(0, 2**17) for _ in range(150)]
        return [[len(arrays)]]

    def make_spy(original, arg_index: int):
        return lambda *args: captured_funcs.append(args[arg_index]) or original(*args)

    df, captured_funcs = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", make_spy(type(df).mapInArrow, 1))
    monkeypatch.setattr(F, "arrow_udf", make_spy(F.arrow_udf, 0))
    if by_batch:
        result_df = map_batches(
            df, lambda batches: map(allocate_arrays, batches), "arrays int"
        )
        pickled_task = cloudpickle.dumps(lambda: list(captured_funcs[0]([None])))
    else:
        result_df = with_text_results(df, allocate_arrays, "arrays int", F.lit("text"))
        pickled_task = cloudpickle.dumps(lambda: captured_funcs[0](pa.array(["text"])))
    assert result_df.first().arrays == 150
    repo_root = Path(__file__).parents[2]
    retained_kb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], input=pickled_task, cwd=repo_root
    )
    assert int(retained_kb) < 30_000
