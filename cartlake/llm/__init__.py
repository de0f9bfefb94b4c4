"""LLM data preparation: filtering, deduplication, decontamination, mixing, sharding and chat formatting.

Task functions are pickled by value, so executors need numpy and pyarrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
