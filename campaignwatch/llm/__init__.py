"""Preparing text corpora for language-model training.

Each module is one operator on a ``documents`` table (doc_id, text, lang,
source, n_chars): mixing, near/line/exact deduplication, WARC archives,
benchmark decontamination, language identification, quality scores, sharding
and personal data.  ``queries`` applies them to a table folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
