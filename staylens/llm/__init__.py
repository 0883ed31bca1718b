"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over a DataFrame of documents, pages or vectors; ``queries``
applies them to the tables of a source folder.
"""
