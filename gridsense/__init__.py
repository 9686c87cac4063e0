"""gridsense: sensor curation, streaming analytics and failure prediction on Apache Spark.

Readings from transformers and rectifiers at power plants are curated from raw history to
reporting tables, aggregated over live streams, turned into point-in-time features and used to
train, score and monitor failure classifiers.  Everything is expressed with the DataFrame, SQL,
Structured Streaming and ML APIs so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
