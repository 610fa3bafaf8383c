"""Training-data operators: near copies, contamination, toxicity, packing, archives and search."""
