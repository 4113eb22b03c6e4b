"""Record identity for topic records.

A topic record is named by its position: (partition, offset) within one topic, or
(topic, partition, offset) across topics.  Re-reading a range of the topic delivers exact
copies of records; they must count once.  A producer retry, in contrast, sends the same line
again under a new offset, and that is a new record which counts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

RECORD_KEYS = ("partition", "offset")
TOPIC_RECORD_KEYS = ("topic", "partition", "offset")


def distinct_records(records: DataFrame, keys: Sequence[str] = RECORD_KEYS,
                     exact_copies: bool = True) -> DataFrame:
    """One row per record identity.

    Stored topic tables repeat a record only as an exact copy, and every column a job keeps is
    a function of the record, so with ``exact_copies`` the identity dedupe is a plain
    ``distinct`` over the kept columns.  That plans as a hash aggregate with an empty buffer
    and a map-side partial step (copies read by one task merge before the shuffle); a
    ``dropDuplicates`` would carry ``first()`` string buffers, which force a slower sort-based
    aggregate.  Identity keys are near-unique, so no key can be hot.

    When copies may differ outside the keys, pass ``exact_copies=False`` to keep one
    arbitrary row per key.
    """
    missing = [k for k in keys if k not in records.columns]
    if missing:
        raise ValueError(f"record keys {missing} are not among the columns")
    if exact_copies:
        return records.distinct()
    return records.dropDuplicates(list(keys))
