"""The corpus pipeline leaves only its last result in the shared folder."""

import os

import corpus_pipeline
from tapewire.llm.tables import shared_folder
from tests.conftest import scale_dir


def test_only_the_result_stays(spark):
    folder = shared_folder(spark)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    result = corpus_pipeline.run(spark, scale_dir("sf0.001"))
    left = {name for name in os.listdir(folder) if not name.startswith(".")} - before
    assert len(left) == 1 and left.pop().startswith("pipeline-")
    assert len(result.collect()) > 100
