"""Operators that prepare text corpora, token files and vectors for training language models.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to a folder of tables. Functions that run inside tasks are sent
with the job, so executors need Spark's Python but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
