"""DataFrame-to-DataFrame operators over frames, ticks and price series."""
