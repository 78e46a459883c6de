"""Jobs that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to a
folder of Parquet tables. No other part of the package imports this one.
"""
