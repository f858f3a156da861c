"""Intermediate tables in the shared folder."""

from __future__ import annotations

from blotter.operators.staging import stored

__all__ = ["stored"]
