"""Jobs and reports, one module per subject area.

Each module has pure builders (DataFrames in, DataFrame out) and thin entry
points that read the source tables of a data folder and call them.
"""
