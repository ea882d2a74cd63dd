"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, packing.

Each module holds one operator over a documents table; ``queries`` applies them to a dataset
folder. A word is a maximal run of bytes other than ASCII white space, unchanged.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers travel with the job, so the workers need this
# package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
