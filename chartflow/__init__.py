"""chartflow: a Spark-native daily music-chart ELT.

Provider responses are normalised into canonical track, artist and audio-feature
records, landed as JSON, loaded into date-partitioned raw tables, staged with a
newest-record-wins rule, modelled into an artist dimension with full change
history, a wide track fact and a trends mart, and checked by a declarative
data-quality suite. Every step is a DataFrame transformation that Spark
partitions and shuffles; nothing collects data rows to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
