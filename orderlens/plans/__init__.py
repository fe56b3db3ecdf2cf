"""The jobs: reports, catalog queries, exports, audits and analytics.

Each job is a function of the shop tables and its parameters that returns
a DataFrame.  ``run_*`` functions take ``(spark, data_dir)`` and run a job
over the Parquet tables in ``data_dir`` with the standard parameters of
:mod:`orderlens.plans.params`.
"""
