"""Predefined queries over a directory of input tables, with one subpackage per topic.

Every query is a function of (spark, data_dir). Queries that write data accept an optional ``output``
path, which defaults to a new subdirectory of the cluster's shared directory. Queries that can be
expressed in SQL have a ``.sql`` file of the same name alongside them; see ``plans.sql``.
"""
