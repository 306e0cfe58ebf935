"""Operators that prepare text corpora for training language models.

Filtering, de-duplication, decontamination, formatting, packing, sharding and
archiving of documents, each as a Spark job over a whole table. Operators
take and return DataFrames; `staylens.llm.queries` applies them to a folder
of tables.
"""
