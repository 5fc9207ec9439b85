"""Ad-log and audience analytics on Spark.

Functions from DataFrames to DataFrames, grouped by what they touch:

* ``sources``   - reading raw log text, dictionaries, geocoder answers; sinks.
* ``functions`` - Column expressions (strict number parsing, blank tests, geohash).
* ``operators`` - funnel measures, identifiers, taggers, profiles, geo, graphs.
* ``plans``     - named jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming consumers of the message topic.
"""

__all__ = ["schema"]
