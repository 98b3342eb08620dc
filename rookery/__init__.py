"""rookery: Spark jobs that turn raw chess-game archives into typed tables and reports.

The library is organised by what each layer does:

* ``rookery.sources``   reading the landed line tables, archive files and the live feed;
  writing archives, CSV and Parquet back out.
* ``rookery.functions`` column expressions: line cleaning, tag extraction, rating parsing,
  time categories, outcome flags and percentages.
* ``rookery.operators`` DataFrame-to-DataFrame building blocks: game assembly, parsing,
  enrichment, reports, profiling, exports, data-quality checks, player statistics.
* ``rookery.plans``     named jobs taking ``(spark, data_dir)`` that read the input tables and
  return one result DataFrame each.
* ``rookery.streaming`` Structured Streaming jobs over the feed and the landing folder.
"""

__version__ = "0.1.0"

import sys as _sys

# Functions shipped to Python workers (Arrow batch functions) travel with their code, so
# executors need no installed copy of this package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
