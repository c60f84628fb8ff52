"""Landing layer: validate extracted records, assign ids, deduplicate and write to the raw store."""
