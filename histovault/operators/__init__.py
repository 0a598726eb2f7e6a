"""Reusable DataFrame operators of the warehouse load; none knows about telecoms."""
