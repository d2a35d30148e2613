"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: ``listing_lines`` (one row
per physical line of an uploaded file), ``bonus_prices`` (lookup documents) and
``upload_events`` (bucket notifications). Jobs that write outputs write them to a new
folder under the session's checkpoint folder and return what they wrote, read back.
"""
