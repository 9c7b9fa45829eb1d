"""Preparing text collections for language-model training, as Spark jobs over ``documents``-like tables."""
