"""Operators that turn web pages and documents into training data for language models.

The operators share these input schemas, which may include extra columns:

documents
    ``doc_id, text``. Null text is treated as empty. Ids may be null or duplicated.
pages
    ``page_id, url, html``. Null html is treated as empty. Ids may be null or duplicated.
embeddings
    ``vec_id, embedding, label``. Rows with a null in any of these columns are ignored.

All operators handle these edge cases the same way; see each operator's docstring for others:

- Empty input produces empty output with the usual schema.
- Texts are processed in full regardless of length, so task memory scales with the longest text.
- Extra columns never affect results, regardless of their names. Operators that return every input
  row pass them through, overwriting any that share a name with an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
