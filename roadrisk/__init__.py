"""Weather and road-collision analytics on Spark.

The package ingests raw collision records and weather reports, flags rain, snow,
wind, low visibility and frost, joins each collision to the first weather report
of its station and local hour, and derives monthly and yearly statistics,
contributing-factor rankings, location hotspots and condition shares, weather
prevalence baselines, profiling queries and partitioned exports.

Layout:

* ``functions``  -- column builders (time parsing, numbers, percents, calendar).
* ``sources``    -- readers for raw tables, CSV/JSON files, stored downloads.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sinks``      -- writers for partitioned exports, map layers, year reports.
* ``plans``      -- ready-made queries over a folder of raw tables.
* ``streaming``  -- Structured Streaming versions of ingestion and counting.
"""

__version__ = "0.1.0"
