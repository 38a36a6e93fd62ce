"""Models trained on the archive.

Each model has a directory: `fit` trains and saves it there, and `predict` uses the saved model.
"""
