"""DataFrame-to-DataFrame operators; each module covers one part of the telemetry."""
