"""Operators that turn crawled text into a language-model training corpus.

Each module holds one operator with a general interface and one job over the
``documents`` or ``pages`` table:

* ``warc``: metadata and plain-text records derived from crawled responses;
* ``sketches``: bottom-k fingerprints of word shingles;
* ``exact_dedup``: groups of identical texts through an extendible-hash index;
* ``near_dedup``: groups of nearly identical texts through min-max hashing;
* ``secret_scan``: credentials in texts, judged by how many owners share them;
* ``substring_dedup``: removal of passages that occur earlier in the corpus;
* ``packing``: documents packed into training sequences;
* ``language``: nearest-centroid language identification;
* ``mixing``: repetition of documents so that sources meet target weights;
* ``token_counts``: tokens attributed to the sections of a document;
* ``manifest``: a Merkle tree over all rows, with proofs that a row belongs to it;
* ``lexical_search``: the documents that share the most telling terms with a query;
* ``repetition``: quality rules on what a text repeats within itself.
"""
