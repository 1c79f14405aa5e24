"""Ready-made jobs over a folder of delivered tables.

Every job takes a session and the folder holding ``deliveries``,
``order_lines`` and ``feed_lines`` (one Parquet file each) and returns a
DataFrame.
"""
