"""newsignal: market-news signals on Spark.

Turns a raw news feed, a company dictionary and daily prices into curated
articles, text features, sentiment and impact scores, per-ticker rankings and
rule-based recommendations.  Every operator is a DataFrame -> DataFrame
function or a Column expression, so the same logic runs in batch jobs and in
Structured Streaming queries.

Layout:
  functions/  Column expressions (text cleaning, dates, sentiment rules).
  sources/    Readers with explicit schemas (feed, dictionary, uploads, snapshots).
  operators/  Relational building blocks (current articles, tagging, ranking,
              market windows, splits, evaluation, vocabularies).
  ml/         MLlib feature pipelines and models.
  plans/      Named jobs: each takes (spark, data_dir) and returns a DataFrame.
  streaming/  Structured Streaming ingest, ranking and analysis.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so Arrow UDFs
# work on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
