"""Batch jobs over an order data folder.

Each public function takes ``(spark, folder, ...)`` and returns a DataFrame;
nothing is collected. ``folder`` holds the Parquet tables ``raw_order_lines``,
``nested_orders``, ``order_messages``, ``fraud_ips``, ``products`` and
``locations``.
"""
