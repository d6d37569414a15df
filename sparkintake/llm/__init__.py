"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Operators that add columns preserve all input
rows and columns, except that an existing column with the same name as an output column is overwritten.
"""
