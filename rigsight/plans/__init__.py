"""Jobs that read and write the lake and the serving tables."""
