"""Preparing text corpora for training language models: filtering, duplicate
removal, scoring, mixing, packing and token files, each as Spark jobs over a
``documents`` table (doc_id, text, lang, source, n_chars)."""
