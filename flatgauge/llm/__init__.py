"""Text corpus preprocessing for language model training. Nothing else in the library imports this package.

Document operators require ``doc_id`` and ``text`` columns and follow these rules unless documented otherwise:

- Each input row produces one output row, so empty input produces empty output.
- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows get the same result. Rows with a duplicate or null ``doc_id`` are evaluated on their own text.
- Other columns are passed through, unless overwritten by an output column of the same name.
"""

from flatgauge.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
