"""seatwise: Spark jobs that turn records of who held which seat, and when, into clean tables.

The library reads three kinds of raw input -- delivered JSON member profiles, positioned words
of printed chronologies, and stored roster web pages -- and rebuilds them as typed tables:
service periods with imputed dates, over-capacity and vacancy reports, seat lanes inferred from
successors, dated chronology entries with notes and footnotes, and a roster of sitting members.

Every operator is a function from DataFrames to DataFrames, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.
"""

__all__ = ["session"]
