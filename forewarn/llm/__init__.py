"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

All operators take a DataFrame with `doc_id` and `text` columns and follow these conventions:

* Texts are never truncated, and null text is treated as an empty string.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators with their own output schema ignore them. Operators that add columns
  preserve them, overwriting only those whose names collide with an added column.
"""
