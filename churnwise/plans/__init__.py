"""Jobs: each function takes a session and a data folder and returns a DataFrame.

These are the entry points a data team schedules; they compose the operators
in ``churnwise.operators`` over the tables of one data folder.
"""
