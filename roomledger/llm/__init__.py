"""Text-corpus preparation for language-model training, as Spark jobs.

Filtering (quality rules, quality classifier, URL rules, licence scan), near-duplicate removal, benchmark
decontamination, chat formatting, web archives, packing into fixed-length sequences and compressed token files.
Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables.
"""
