"""Operations and working-capital analytics for ERP exports, on Spark.

Subpackages:

- ``functions``: Column expressions for parsing, text cleanup, hierarchy and aging.
- ``sources``: reading the raw exports and Excel workbooks.
- ``operators``: cleaning, reports, KPIs, forecasts and data-quality checks.
- ``plans``: named jobs over a folder of exports and the whole batch run.
- ``streaming``: the incrementally maintained monthly sales summary.
"""
