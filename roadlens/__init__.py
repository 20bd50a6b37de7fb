"""roadlens: Spark jobs for crowd-sourced road-incident feeds and lookup telemetry."""
