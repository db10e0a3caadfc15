"""Text-corpus operators for preparing training data, each a function from DataFrames to a DataFrame.

``token_files``     token ids packed into equal-length sequences in Arrow stream files
``token_counts``    token counts from a table of frequent words and per-worker caches
``byte_bpe``        byte-level BPE encoding and decoding from a rank file
``exact_dedup``     exact duplicates of a new batch against an immutable snapshot
``simhash``         near duplicates by SimHash fingerprints and a Gray-ordered index
``passages``        repeated passages found by content-defined chunks
``line_spread``     boilerplate lines that many sites share
``toxicity``        weighted lexicon scores
``decontaminate``   benchmark items that leaked into documents
``url_rules``       allow and block rules for web addresses
``periodic_runs``   stretches that repeat the same words over and over
``personal_data``   personal identifiers, by their form and by the words around them
``phrases``         frequent phrases and collocations
``queries``         jobs ``(spark, tables_dir) -> DataFrame`` over stored tables

What holds for all of them: a null text counts as empty, a null id is carried along as it is, rows
that repeat are each given their own result row, columns that an operator does not name are left out
of its result (so a column of any name may be present in the input), and an empty table gives an empty
result with the same columns.
"""
