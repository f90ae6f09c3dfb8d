"""Operators that turn crawled text into training data.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs them over the
stored tables of a folder. Functions that run on executors travel with the task, so a cluster
needs no installed copy of this package.
"""

from harvestframe.functions.shipping import ship_by_value

ship_by_value(__name__)
