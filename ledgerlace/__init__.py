"""Address clustering and forensic analytics for coin ledgers, on Apache Spark.

``ledgerlace.jobs`` contains the runnable jobs. They are built from ``operators``, ``graph``,
``models`` and ``streaming``, which transform DataFrames, and ``sources``, which handles I/O.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
