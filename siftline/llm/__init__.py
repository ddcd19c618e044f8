"""Operators that turn a text corpus into training data for language models."""

from pyspark import cloudpickle

import siftline

# Ship this code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(siftline)
