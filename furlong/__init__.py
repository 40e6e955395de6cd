"""furlong: racing data loading and cleaning as Spark DataFrame jobs.

Landed feed payloads (JSON) and race pages (HTML) are checked, flattened and
loaded into four keyed raw tables, and the raw tables are cleaned into typed
feature tables for analysis. See the README for the list of jobs.
"""

__version__ = "0.1.0"
