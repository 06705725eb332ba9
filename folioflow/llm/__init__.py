"""Operators that turn a web crawl into training data for language models.

Most take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless stated
otherwise, an operator reads only its documented columns, so extra columns cannot cause name
collisions. Texts are never truncated, and empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
