"""DataFrame operators: scans over ordered series, laps, pit detection, extension, reports."""
