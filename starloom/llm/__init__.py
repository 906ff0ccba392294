"""Text corpus preparation for language model training: filter, deduplicate, mix, shard and pack."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
