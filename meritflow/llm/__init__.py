"""Text corpus preprocessing for language model training.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Other
columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
