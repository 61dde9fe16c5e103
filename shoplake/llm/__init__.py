"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenization, packing and search.

The operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
