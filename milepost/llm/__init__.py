"""Operators that turn a corpus into training data for language models.

Each operator reads only its documented columns and ignores all others, regardless of their names.
Unless documented otherwise:

- rows with a null ID are dropped, since results cannot reference them;
- rows are deduplicated by ID, keeping the one whose text, source and other values sort last;
- null text is treated as an empty string, and a null source as a separate source;
- texts are never truncated, regardless of length;
- empty input produces an empty result with the usual schema.

Intermediate results are staged as Parquet in shared storage, so losing an executor only requires
rerunning its tasks.
"""

from milepost.runtime import register_module_by_value

register_module_by_value(__name__)
