"""Jobs for feature search, ranking and selection, and for model training."""
