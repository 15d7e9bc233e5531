"""A model trained by one application serves the next one."""

import os
import subprocess
import sys

import pytest

from tabclass import config
from tabclass.plans import training

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from tabclass.plans import model, training
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
settings = model.TrainingSettings(elastic_net_params=(1.0,), reg_params=(0.001,), max_iter=10)
if sys.argv[3] == "train":
    trained = training.train_on_evaluations(spark, sys.argv[1], settings)
else:
    trained = training.current_model(spark, sys.argv[1], settings)
print("MODEL", trained.path, trained.report.count())
"""


def application(tables_dir, shared, step):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    return subprocess.run([sys.executable, "-c", APPLICATION, tables_dir, shared, step], cwd=root, text=True,
                          capture_output=True, env=os.environ | {"PYTHONPATH": root}, timeout=600)


def test_second_application_loads_the_model_of_the_first(tables_dir, scratch):
    assert "LookupError" in application(tables_dir, scratch, "predict").stderr
    trained = application(tables_dir, scratch, "train")
    loaded = application(tables_dir, scratch, "predict")
    line = [x for x in trained.stdout.splitlines() if x.startswith("MODEL")]
    assert line and line == [x for x in loaded.stdout.splitlines() if x.startswith("MODEL")]
