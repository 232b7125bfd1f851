"""feedflow: a category news feed pipeline as Spark DataFrame and Structured Streaming jobs.

Saved headline responses or live API calls become JSON messages on a topic;
the topic is decoded, validated, deduplicated per arrival batch and upserted
into an article store partitioned by category; the store serves per-category
feeds with display-ready cards.
"""

__version__ = "0.1.0"
