"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its NumPy and Arrow kernels are pickled by
value and shipped with each job, so executors need those two libraries, plus ``sentencepiece``,
``xxhash`` and ``zstandard``, but not this package.

Unless an operator documents otherwise, a word is a run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return, and an output column replaces any input column
of the same name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
