"""The operators run on workers that can't import the package."""

import os
import subprocess
import sys

from tests.conftest import ROOT

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from candela.llm import jobs, chat_format, periodic_runs, warc_packages
import corpus_pipeline

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {folder!r}).getOrCreate())
data = {data!r}
for job in (jobs.host_quality, jobs.similar_components, jobs.page_articles, jobs.document_secrets, jobs.document_languages, jobs.token_alignment):
    assert job(spark, data).count() > 0, job
docs = spark.read.parquet(data + "/documents.parquet")
assert periodic_runs.find_runs(docs).count() == docs.count()
turns = spark.read.parquet(data + "/conversations.parquet")
assert chat_format.conversation_digests(turns).count() > 0
pages = spark.read.parquet(data + "/pages.parquet")
packages = warc_packages.write_packages(pages, {folder!r} + "/packages")
assert warc_packages.read_packages(packages).count() == pages.count()
assert corpus_pipeline.run(spark, data).count() > 0
print("all ran")
"""


def test_operators_run_where_the_package_is_not_installed(tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    script = tmp_path / "run.py"
    script.write_text(SCRIPT.format(root=ROOT, folder=str(tmp_path / "shared"), data=data))
    # Workers inherit neither the path that the script adds nor the working directory's packages.
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, check=False)
    assert "all ran" in done.stdout, done.stderr[-3000:]
