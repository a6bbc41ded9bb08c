"""gavel: a warehouse library for raw marketplace CSV feeds, built on stock Apache Spark.

Raw text feeds are loaded unchanged, checked against named data-quality rules,
typed leniently, deduplicated and published as a star schema (fact, dimensions,
calendar), with reports and streaming variants on top. Every transform is a plain
function from DataFrames to DataFrames so Catalyst plans it end to end.
"""

__version__ = "0.1.0"
