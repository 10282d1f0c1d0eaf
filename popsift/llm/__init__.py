"""Preparation of text corpora for language-model training: dedup, filtering, scoring, mixing, output."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code with them; it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
