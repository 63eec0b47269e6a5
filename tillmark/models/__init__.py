"""The BG/NBD purchase model and the Gamma-Gamma spend model: fitting, scoring and validation."""
