"""Operators for preparing text corpora: archiving, deduplication, filtering, extraction and tokenization.

Functions that run in Python workers are shipped by value, so executors need
only numpy, pandas, pyarrow, regex, pyahocorasick and xxhash, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
