"""Intermediate table helpers for the corpus operators; see :mod:`tabrisk.runtime.scratch`."""

from tabrisk.runtime.scratch import (
    Scratch,
    lasting_table,
    releasing_shuffles,
    write_table,
)

__all__ = ["Scratch", "lasting_table", "releasing_shuffles", "write_table"]
