"""Jobs: compositions of operators over a source folder, each returning one result table.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the raw tables as
``<table>.parquet``.  Stage tables that jobs write go below the session's shared folder
(``spark.checkpoint.dir``).
"""
