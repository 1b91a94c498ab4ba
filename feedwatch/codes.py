"""Code values of the control tables and the defaults of a monitor run.

The control tables store statuses and reasons as integer codes whose names live
in ``look_up_typ_val``. The monitor needs only a few of them, collected here so
that every check can take them as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

# Feed (batch_config) status codes.
FEED_ACTIVE = 100003
FEED_INACTIVE = 100004

# Batch (batch_txn) status codes.
BATCH_OPEN = 100011
BATCH_COMPLETED = 100012
BATCH_FAILED = 100013

# Receipt exception reason for a file that was sent again.
REASON_DUPLICATE = 100017

# Value of the delay-check flag that switches the check on; compared exactly.
CHECK_FLAG_ON = "Y"

# Grace period, in days, added after a batch's deadline before it counts as delayed.
DEFAULT_GRACE_DAYS = 65

# Alert kinds of the two checks.
KIND_OPEN = "open"
KIND_DELAYED = "delayed"

# Target system whose exception messages become control alerts.
CONTROL_TARGET = "CTRL"

# Exception type written into business-exception envelopes.
BUSINESS_EXCEPTION = "Business Exception"

# Default destination queue and the set of first-in-first-out queues.
DEFAULT_QUEUE = "control"
DEFAULT_FIFO_QUEUES = frozenset({"batching"})


@dataclass(frozen=True)
class MonitorCodes:
    """Status codes a run tests against; override for a database with other codes."""

    feed_active: int = FEED_ACTIVE
    batch_open: int = BATCH_OPEN
    check_flag_on: str = CHECK_FLAG_ON


DEFAULT_CODES = MonitorCodes()
