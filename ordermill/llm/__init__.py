"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
them to whole tables with production parameters. Functions that run on
executors are shipped with the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
