"""The main pipeline: transforms foot-traffic files into per-file, monthly and intra-metro flows."""
