"""Preparation of text corpora for language-model training: filters, near-duplicate removal, packing and search.

Functions of this package that run in tasks are sent to the executors with
the job, which need numpy, pyarrow, xxhash and tiktoken but no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
