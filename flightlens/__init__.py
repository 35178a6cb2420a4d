"""flightlens: navigation-error analytics for aircraft telemetry on Apache Spark.

The library turns raw aircraft event messages into typed flight events, measures how far each
reported move departs from the move its velocities predict (the navigation error), summarises
those errors per plane (histograms, rolling and sliding-window maxima, quantiles), finds each
event's nearest other plane, computes trailing average speeds and maintains a per-event feature
store.  Every operator is a DataFrame transformation; streaming jobs use Structured Streaming.
"""

__version__ = "0.1.0"
