"""Preparing text, web pages and embeddings for language-model training.

Each module holds one operator on DataFrames; :mod:`rolegraph.llm.queries`
applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with their tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
