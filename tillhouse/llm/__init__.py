"""Text corpus preparation for language model training: cleaning, deduplication, tokenization, packing and archiving.

Operators take DataFrames and column names. ``queries`` applies each of them to a directory of tables. Nothing else
in the library depends on this package.

All operators handle edge cases the same way, unless their docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Rows with the same id and text count as one document, and each row receives that document's result. Rows that share
  only an id, including a null id, are different documents.
- An empty table produces an empty result with the usual schema.
- Extra columns may have any name. An input column with the same name as an added column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
