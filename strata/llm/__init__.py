"""Operators that turn crawled text into training data for language models.

Every module holds one operator and the ready-made job that applies it to a
folder of tables. Nothing else in the library imports this package.
"""
