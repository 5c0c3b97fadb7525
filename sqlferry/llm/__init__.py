"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- All input rows and columns are preserved. Output columns are added, replacing input columns with the same name.
- Null text is treated as an empty string. A null ``doc_id`` sorts last. Duplicate IDs and rows are allowed.
- Empty input produces empty output.
- Texts are never truncated. A task processes half a megabyte of text per batch, or a single longer text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
