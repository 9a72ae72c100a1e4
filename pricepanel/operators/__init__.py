"""Reusable DataFrame operators: ordered-window helpers, data checks and joins.

Each operator takes its key, order and value columns as arguments so the same
code serves report bodies, price series and any model under test.
"""
