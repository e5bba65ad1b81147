"""Jobs: each reads the raw tables of a data folder and runs an operator chain.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the delivered
tables as ``<name>.parquet``; jobs that must persist tables write them under a
fresh folder below the session's checkpoint directory.
"""
