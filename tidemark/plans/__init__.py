"""Jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs, composes operators and returns the result
as a DataFrame; jobs that publish data also write it (under the session's
checkpoint folder) and return what they wrote, read back.
"""
