"""Defaults shared by the ready-made jobs."""

from __future__ import annotations

import datetime as dt

# Run date of the nightly job and the wall clock the checks compare with.
AS_OF = dt.date(2026, 11, 20)
NOW = dt.datetime(2026, 11, 21, 0, 0, 0)
