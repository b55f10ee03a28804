"""Names for work columns that no column of the data can clash with."""

from __future__ import annotations

import uuid


def own_names(*names: str) -> list[str]:
    """Each of ``names`` with a random ending."""
    return [f"{n}_{uuid.uuid4().hex}" for n in names]
