"""Operators that turn raw documents and web pages into training data for language models.

Documents are tables with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
