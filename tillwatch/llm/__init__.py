"""Text preprocessing for language model training: filtering, deduplication, mixing and sharding.

Operators that annotate rows keep all input columns and add their own. On a name collision, the
operator's column replaces the input column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
