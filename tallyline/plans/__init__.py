"""The jobs: each a function of ``(spark, data_dir, **params)`` returning a DataFrame.

``data_dir`` is the data location holding the landed tables (see
:mod:`tallyline.sources.tables`).  Date windows default to November 2022.
"""

DEFAULT_START = "2022-11-01"
DEFAULT_END = "2022-11-30"
