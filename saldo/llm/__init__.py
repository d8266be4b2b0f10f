"""Operators for preparing language-model training data with Spark.

Each module holds one operator over tables of documents, conversations or vectors:
toxicity scores, line, near-duplicate and repeated-passage removal, benchmark
decontamination, byte-level BPE, language-model scores, chat formatting, nearest
neighbours and personal data.  ``queries`` has a ``(spark, tables_dir)`` function for
each of them.
"""
