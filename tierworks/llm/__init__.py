"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and rows with a null id are dropped;
- each id identifies one text, so repeated rows of a document are not treated as duplicates of each other;
- other columns are ignored or passed through, regardless of their names;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
