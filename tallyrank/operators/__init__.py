"""DataFrame operators: windowed counts, rankings, lateness, ordering, sketches, upserts."""
