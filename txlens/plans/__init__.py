"""Jobs: each reads the tables of a source directory and runs one report.

Every job has the signature ``job(spark, source) -> DataFrame`` where
``source`` is a directory holding ``<table>.parquet`` datasets.  Jobs build
lazy plans; nothing is collected to the driver.
"""
