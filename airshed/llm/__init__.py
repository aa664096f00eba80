"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to a
stored table:

* ``near_duplicates``  classes of documents that share most of their word n-grams
* ``language_id``      language of each document by nearest centroid
* ``warc``             web archives with a two-level capture index
* ``mixing``           document rates that meet target token totals per domain
* ``quality_rules``    weakly supervised combination of heuristic quality rules
* ``packing``          fixed-length training sequences with little padding
* ``topk_search``      exact top-k inner-product search
* ``line_dedup``       removal of passages repeated across documents
* ``toxicity``         classifier trained from toxic examples and unlabelled text
* ``cotraining``       quality classifier trained on two views of a document
* ``page_text``        main text of web pages, by what the pages of a site share
* ``conversation_repair``  cheapest edits that make the turns of a conversation sound
* ``manifest``         Merkle tree over a document table, with a proof per document

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
