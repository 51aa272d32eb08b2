"""candela: Spark-native analytics for market price bars.

Composable ``DataFrame -> DataFrame`` operators that validate raw OHLCV
(open, high, low, close, volume) bars, derive calendar and per-bar features,
compute rolling technical indicators over one long series or many in
parallel, summarise trends, volatility and volume, and publish results as
Parquet datasets.

Layout:

* :mod:`candela.sources`   -- readers and writers (minute bar tables, CSV export
  lines, Parquet datasets).
* :mod:`candela.functions` -- column expressions (validity, event time,
  calendar parts, per-bar features, labels).
* :mod:`candela.operators` -- cleaning, aggregates, rolling indicators,
  rollups, data-quality and ranking operators.
* :mod:`candela.plans`     -- end-to-end jobs composed from the operators.
* :mod:`candela.streaming` -- Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
