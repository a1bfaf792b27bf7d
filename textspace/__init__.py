"""textspace: a vector-space text-mining library on Spark DataFrames.

Documents are cleaned and tokenised with built-in Spark expressions, weighted by
TF-IDF in sparse ``(doc_id, term)`` tables, ranked against queries by cosine
similarity or Euclidean distance, clustered, classified and evaluated.  The
jobs in :mod:`textspace.plans` each read the tables of a folder and return one
DataFrame; the analysis options (stop-word language, lexicon, document
frequency by token or substring) are parameters of the operators they call.
"""
