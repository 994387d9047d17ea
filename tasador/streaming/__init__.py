"""Incremental jobs on Structured Streaming: landing page files, exploding
sightings, price-drop alerts and request scoring."""
