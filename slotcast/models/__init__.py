"""Model training, cross-validation, baselines and blending."""
