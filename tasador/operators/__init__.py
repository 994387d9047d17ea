"""DataFrame-to-DataFrame building blocks: reshaping, joins, profiles, sets."""
