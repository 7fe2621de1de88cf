"""parlay: market, macro and sports feeds turned into model-ready tables on Spark.

Layers:

* ``parlay.sources``    landed payload rows -> typed rows; readers and sinks.
* ``parlay.functions``  column expressions (parsing, cleaning, name keys, ids).
* ``parlay.operators``  DataFrame -> DataFrame steps (dedupe, windows, buckets,
                        quality checks, entity resolution, grammar ordering).
* ``parlay.plans``      end-to-end jobs; every public job takes
                        ``(spark, tables_dir)`` and returns a DataFrame.
* ``parlay.streaming``  incremental versions of the keyed upserts.
* ``parlay.ml``         splits, preprocessing, forest and boosted models, and metrics.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "ml"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside Spark tasks (the BLAKE2b id, grouped
# pandas steps) are shipped by value, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
