"""paywatch: screening payment tables for suspicious activity with Spark.

Detection rules, customer profiles, an isolation-forest anomaly model with
batch and streaming scoring, and the alert tables and reports that
investigators read, all as DataFrame operations.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The model's Python steps (growing and walking trees) run in Spark's Python
# workers, which need not have this package installed: ship its functions
# with the tasks instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
