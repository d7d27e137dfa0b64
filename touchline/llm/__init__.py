"""Text corpus preprocessing for language-model training.

Operators take *documents*: a DataFrame with `doc_id`, `text` and any other columns. Unless an operator's
docstring states otherwise, these rules apply:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Each text is processed in full.
- Other null values are passed through, and duplicate rows each produce their own result.
- Empty input returns an empty DataFrame with the usual schema.
- A column that an operator adds replaces an input column of the same name. Operators that filter or rewrite
  documents return exactly the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
