"""End-to-end jobs and reports, composed from the sources and operators.

`ingestion`, `refresh`, `loading` and `cycle` write to caller-specified destinations. The
`*_reports` modules contain functions that take (spark, data_dir) and each build one report from the
datasets in a data directory.
"""
