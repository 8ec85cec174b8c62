"""General-purpose DataFrame operators. They are model-agnostic and give exact results under key skew."""
