"""Physical plans that must hold at scale, and the session's settings."""

import os
import subprocess
import sys

import pytest

from tallyframe.plans import patents, stocks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [stocks.daily_returns_query, stocks.moving_average_close_20d_query, stocks.volume_spikes_query])
def test_series_queries_shuffle_quotes_once(spark, query):
    plan = _plan(query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1


def test_enriched_listing_reads_only_its_columns(spark):
    plan = _plan(patents.patent_enriched_listing_query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert "claims" not in plan and "creceive" not in plan


def test_jobs_need_a_checkpoint_folder(tmp_path):
    code = ("from pyspark.sql import SparkSession; from tallyframe.session import checkpoint_root\n"
            "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "try: checkpoint_root(spark)\n"
            "except RuntimeError as e: print('said:', e)")
    # An empty settings folder leaves the checkpoint folder unset.
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "said: set spark.checkpoint.dir" in out.stdout
