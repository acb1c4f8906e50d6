"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Operators that add columns preserve the input columns, overwriting any with the same name as an output column.
Invalid UTF-8 never causes a failure: it is scored, compared and encoded as the replacement character U+FFFD.
"""

from pagetide.session import pickle_module_by_value

pickle_module_by_value(__name__)
