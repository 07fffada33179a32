"""Linear algebra routines that Spark lacks. They run inside tasks, on one portfolio's time series.

Matrices hold one series per row and one date per column, with NaN for null.
"""
