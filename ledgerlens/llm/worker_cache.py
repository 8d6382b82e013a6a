"""Objects that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any


def kept_in_worker(make: Callable[..., Any], *args: str | int) -> Any:
    """``make(*args)``, built once per Python process.

    Functions arrive with each task as new copies, so a cache of their own would be empty each time; a module object lasts.
    """
    kept = vars(sys.modules.setdefault("ledgerlens_kept", ModuleType("ledgerlens_kept")))
    key = f"{make.__qualname__} {args}"
    if key not in kept:
        kept[key] = make(*args)
    return kept[key]
