"""harvestframe: Spark jobs for survey variable catalogues and very wide integer extracts.

The library turns raw service responses (JSON tree pages, XML variable listings, job status
polls, download listings) and unpacked CSV extracts into DataFrames, and runs the catalogue
work on them as Spark jobs: tree walks and roll-ups, incremental loading, request batching,
job tracking and per-column integer typing.

Sub-packages:

- ``functions``: ``Column`` expressions and the one Arrow-batched XML parser.
- ``sources``: readers and writers of responses, extracts, tagset files and tables.
- ``operators``: DataFrame-in, DataFrame-out operators.
- ``streaming``: Structured Streaming versions of the incremental loaders and job trackers.
- ``plans``: named jobs that read the stored tables from a folder and run the operators.
"""

__version__ = "0.1.0"
