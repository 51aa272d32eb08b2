"""Every job with an expected-result statement returns the statement's rows."""

import os

import pytest

from candela import jobs
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

SQL = jobs.expected_sql()


def test_pair_tiles_do_not_change_correlations(spark):
    from candela.operators.correlation import pairwise_return_correlation
    from candela.plans.clean import clean_bars
    from candela.sources.tables import read_minute_bars

    bars = clean_bars(read_minute_bars(spark, os.path.join(data_root(), "sf0.01")))
    one = spark_rows(pairwise_return_correlation(bars, tile_series=1000))
    many = spark_rows(pairwise_return_correlation(bars, tile_series=4))
    assert_same_rows(many, one, rtol=1e-12)
