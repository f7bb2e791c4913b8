"""clickwide: the ingestion layer of a clickstream warehouse for an online mall, on Spark.

It builds the keyed geo dimension from an area tree, keeps the keyed user dimension
current from the member change log, decodes raw click messages, widens every click
event with user, location and page attributes, and lands the wide rows as JSON
messages and a date-partitioned warehouse table. The same DataFrame functions serve
batch jobs and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
