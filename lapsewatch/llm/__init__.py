"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as an empty string, and nulls in other columns as ordinary values;
* each row is a separate document, even if its ``doc_id`` or the whole row is duplicated;
* empty input produces an empty result with the usual schema;
* output columns overwrite input columns of the same name, and extra columns have no effect;
* each text is loaded in full, so task memory is proportional to the longest text.
"""
