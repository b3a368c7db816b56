"""Text corpus preprocessing for language model training.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators that return
documents preserve all other columns; an output column overwrites an input column of the same name.
Empty input produces empty output. Texts are always processed in full.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
