"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with its general interface and the query that
applies it to a whole table:

* ``jaccard``: similarity join of word n-gram sets, grouped into components
* ``bpe``: byte-pair encoding and decoding with a public vocabulary
* ``repeats``: removal of byte strings that stand earlier in the corpus
* ``exact_search``, ``vector_search``: exact and approximate nearest vectors
* ``mixing``: sampling towards target shares of sources, languages and topics
* ``licenses``: license texts found by conditional compression
* ``lines``: removal of repeated runs of lines
* ``chat``: conversations as training text with a loss mask
* ``toxicity``: calibrated toxicity scores
* ``centroids``: exact k-means on whole-numbered vectors
* ``filter_audit``: what each document filter removes in every order of the filters
* ``fingerprints``: order-independent fingerprints as sums over paragraphs
"""
