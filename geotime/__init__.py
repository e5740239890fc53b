"""geotime: geospatial and point-in-time analytics as Spark DataFrame jobs.

Every public function takes DataFrames (or a session and paths) and returns a
DataFrame, so jobs chain with ``df.transform`` and stay inside Catalyst's plan.

The few pandas UDFs in the package are pickled by value, so Python workers
need no installed copy of ``geotime``.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
