"""Operators that prepare text corpora for training language models.

They work on documents: DataFrames with a bigint ``doc_id``, a ``text`` and, for some operators,
a ``lang`` or ``source``. Unless documented otherwise:

- a word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return, and a null text has no words;
- texts are processed whole, so task memory scales with the longest text, not the corpus size;
- empty input produces an empty result with the same output schema;
- extra columns never affect the result, and are overwritten if they share an output column's name.

Hot keys are pre-aggregated before each shuffle. Joins on hot keys are either salted or have both
sides materialized so that adaptive query execution (AQE) can split the skew. Keep AQE enabled.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
