"""gannet: retail, delivery-risk, attendance, game-room and gesture analytics on Spark.

Everything is expressed as DataFrame transformations (Spark SQL, MLlib and
Structured Streaming).  Sub-packages:

- ``sources``   typed readers and writers for the project's tables
- ``functions`` column expressions (calendar, geography, text, labels)
- ``operators`` reusable DataFrame operators (quality checks, time-ordered
                history, global ranking, metrics, sequence windows)
- ``plans``     the domain jobs that compose operators into reports and tables
- ``streaming`` Structured Streaming twins of the order-sensitive operators
"""

__version__ = "0.1.0"
