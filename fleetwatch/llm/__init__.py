"""Training-data preparation for language models: one module per operator.

Every operator takes and returns DataFrames.  Documents are rows with ``doc_id``
and ``text``; other columns are ignored unless an operator names them, so extra
columns of any name do no harm.  Three rules hold everywhere:

* a null text counts as an empty one;
* a row without ``doc_id`` takes no part, because no result could name it;
* an empty table gives an empty result with the same columns.
"""
