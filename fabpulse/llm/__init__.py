"""Text preprocessing for LLMs: filtering, deduplication, scoring, tokenization and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Each row is
a separate document, even if its id is null or duplicated. Invalid UTF-8 bytes are decoded as
U+FFFD. A *word* is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
