"""Jobs that combine sources, landing and models, and write their results to a lake."""
