"""Alternative attribution models and data-driven models."""
