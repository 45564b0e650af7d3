"""Preparing text for language-model training: quality, duplicates, leaks, personal data, mixing, search and formatting.

Each module holds one operator that takes and returns DataFrames.
:mod:`storeflow.llm.queries` applies them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
