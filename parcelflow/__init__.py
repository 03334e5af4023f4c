"""parcelflow: Spark jobs that turn bulk property-assessment and deed extracts into
analysis-ready tables.

The library is a set of DataFrame -> DataFrame operators (``operators``), readers and
writers (``sources``), column expressions (``functions``), end-to-end jobs (``plans``)
and streaming jobs (``streaming``).  The ZIP code region is always a column, never a
driver-side loop, so one plan serves one region or all of them.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so Arrow-batched operators
# run on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
