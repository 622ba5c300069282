"""Models fitted on Spark: sentiment, topics, a text encoder and a small language model."""
