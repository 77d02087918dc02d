"""candlewick: hourly price-bar ingestion, preparation and forecasting on Spark.

The library turns landed bar files, quote payloads, topic messages and cache
snapshots into clean, de-duplicated bar tables; derives changes, moving
averages, scaled features and look-back samples for many symbols at once; keeps
a bar store, a prediction store and a model table; and trains, evaluates and
applies next-close recurrent models as distributed Spark jobs.

Every operator is a function from DataFrames to DataFrames keyed by ``symbol``,
so batch jobs and Structured Streaming queries share the same code.
"""

__version__ = "0.1.0"
