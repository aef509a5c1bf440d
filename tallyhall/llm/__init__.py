"""Operations for preparing text corpora: search, filtering, deduplication,
formatting, archiving, mixing and tokenizing.

Functions that run inside Spark tasks are sent to the executors by value, so
the executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
