"""Training data preparation for language models: filtering, deduplication, privacy, tokenization and packing.

Nothing else in linkloom depends on this subpackage.

Operators that pass input columns through preserve all of them, regardless of name or type; an input
column with the same name as an output column is overwritten. Ids are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
