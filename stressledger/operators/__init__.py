"""DataFrame transformations, from skew-resistant primitives to summary tables."""
