"""feedwatch: completeness and lateness monitoring of data feeds on Spark.

Given the control tables of a feed-loading service (feeds, the files each expects,
batches and arrived files), feedwatch finds open batches and their missing files,
finds feeds whose latest batch is long past its deadline, and turns both into JSON
alert messages for an outbox table and a message queue, once or continuously.
"""

__version__ = "0.1.0"
