"""Reusable table operators: type-2 history, distributed numbering, calendars, checks."""
