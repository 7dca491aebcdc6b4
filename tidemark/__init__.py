"""tidemark: change-data-capture consolidation on Spark.

Given a full export of a relational table and a log of later row changes
(insert, update and delete images cut into dated files), tidemark answers
"what is the current row of every key?" and the questions around it:
history per key, point-in-time state, change monitoring, file compaction
and publishing immutable snapshots, in batch or as a stream.

Everything is expressed with the DataFrame / SQL / Structured Streaming
APIs so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
