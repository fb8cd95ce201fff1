"""Load identifiers, which tables use as idempotency keys to skip already committed loads."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Load:
    """Identifies a write, such as a micro-batch. ``number`` increases monotonically for each ``writer``."""

    writer: str
    number: int = 0
