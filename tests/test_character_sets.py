"""Test that text is preserved without a UTF-8 locale, which executors often lack."""

import os
import subprocess
import sys
from pathlib import Path

CHECK_SCRIPT = """
import sys

from pyspark.sql import SparkSession

from moodwire.plans.catalog import all_plans
from tests.comparison import assert_matches_sql

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark._jvm.java.nio.charset.Charset.defaultCharset().name() == "US-ASCII"
for name in ("ingest_lenient", "archive_scan", "stream_topic_scoring"):
    plan = all_plans()[name]
    assert_matches_sql(plan.run(spark, sys.argv[1]), plan.sql, sys.argv[1])
"""


def test_results_match_sql_when_jvm_default_charset_is_ascii(odd_capture):
    subprocess.run(
        [sys.executable, "-c", CHECK_SCRIPT, odd_capture],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        check=True,
        timeout=300,
    )
