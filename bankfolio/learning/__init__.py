"""Models trained on the feeds and on analyst labels.

Each job saves its model after fitting and reloads it for inference, just as a later run on new
data would.
"""
