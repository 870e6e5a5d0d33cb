"""delaywatch: Spark jobs for school-bus breakdown and delay reports.

Raw report lines arrive as drop files or as records of a message topic. The
jobs clean their free-text fields, build the typed ``bus_log`` table and answer
event-time questions over tumbling windows: the average delay per borough, the
most frequent causes of disruption per morning and afternoon, and the companies
with the highest weighted disruption score, together with latency, throughput
and data-quality figures. Every job is a DataFrame-to-DataFrame transformation
built from Spark's own expressions, so the same code serves batch tables and
Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
