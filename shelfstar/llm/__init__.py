"""Operators that prepare a text corpus for training language models.

All operators follow the same conventions. Null text is treated as an empty string, and text is
never truncated. An operator that adds columns preserves all input rows, including duplicates, and
all input columns except those it overwrites by name. An empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
