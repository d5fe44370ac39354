"""Text corpus preparation for language-model training: extraction, filtering, scoring, tokenising and sharding."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
