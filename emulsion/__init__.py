"""emulsion: a Spark-native catalogue-to-classifier toolkit for historical photographs.

The package turns archive and museum catalogues into labelled image datasets and
classifiers.  Every step is a DataFrame job:

* ``functions``  column expressions (medium normalisation, URL parsing, score maths)
* ``sources``    table readers with explicit schemas, HTML tag and image decoding stages,
                 fetchers and file sinks
* ``operators``  DataFrame -> DataFrame building blocks grouped by stage
* ``plans``      ready-made jobs over a folder of tables, one function per report
* ``streaming``  the same logic over appended tables with Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
