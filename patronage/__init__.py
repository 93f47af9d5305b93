"""Customer lifetime value on Spark.

Historical value from invoice lines, predictive value from per-customer order
summaries (BG/NBD purchase model and Gamma-Gamma spend model), plus the
profiling, cleaning, segmentation, ingestion and streaming jobs around them.
Every function takes and returns Spark DataFrames; the heavy work runs as
Spark aggregations, joins and projections.
"""

import sys


def _ship_functions_by_value() -> None:
    # Functions that run inside tasks (likelihood sums, workbook decoding) are
    # pickled with their code, so executors need not have this package installed.
    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_functions_by_value()
