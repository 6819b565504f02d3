"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated on read.
- Null or duplicate ``doc_id`` values pass through unchanged, and duplicate rows count once per occurrence.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read. Operators that pass them through overwrite any that share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
