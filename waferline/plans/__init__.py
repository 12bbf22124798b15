"""Report pipelines, one module per subject: SPC rates, drift, load ports, lots, faults."""
