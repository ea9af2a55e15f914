"""sluice: batch and streaming ingestion, validation and cleansing of e-commerce tables on Spark.

Raw delivered files land in a typed *bronze* layer with lineage columns; rows are then checked
(required values, duplicate keys, user rules), rejected rows go to a *quarantine* layer with the
reason of the first check they failed, and the rest are cleansed into a *silver* layer. Gold
tables and reports are built from the refined rows.

Every operator takes and returns plain DataFrames built from Spark's built-in expressions, so
Catalyst prunes columns, pushes filters and fuses projections; Python runs only in the few
operators that need per-group state (streaming) or vectorised per-partition arithmetic.
"""

__version__ = "0.1.0"
