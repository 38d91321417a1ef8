"""Reusable DataFrame operators: joins Spark has no single call for (`joins`)
and removal of exact repeated rows (`rows`)."""
