"""Operators that prepare a text corpus for training language models.

Most add columns to the input DataFrame. Existing columns pass through, unless an output column of the same name
overwrites them. The licence scan, archive, conversation trie and search operators return their own schemas and ignore
extra columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
