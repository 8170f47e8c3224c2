"""Rule-based synthetic training data for models that have no labels in the corpus.

These examples give each operator a working default model. To use your own reviewed examples, pass
them to the same `fit_...` functions, either alone or combined with the synthetic data.
"""
