"""DataFrame transformations that do not read or write tables.

Operators with a ``key`` argument group by portfolio by default, or optionally by training request.
"""
