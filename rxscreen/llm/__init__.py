"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions:

- A corpus has a string column ``text``. Operators that compare documents also require an integer
  ``doc_id``; rows with the same ``doc_id`` must be exact duplicates.
- Null text is treated as empty. Character-level operators decode invalid UTF-8 as U+FFFD.
- Other columns pass through, unless an output column of the same name overwrites them.
- Long texts are never truncated. Tasks process slices of bounded size, so their memory usage
  grows only with the longest single text.
- Empty input produces an empty result with the usual schema.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
