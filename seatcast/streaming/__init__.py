"""Structured Streaming jobs that keep poll and panel tables current as input files
arrive. Each keeps its progress in a checkpoint under the shared folder, so a restart
neither loses nor repeats input."""
