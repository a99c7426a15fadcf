"""DataFrame-to-DataFrame transformations.

A *vector table* is a DataFrame with an id as its first column and a ``vector`` column of type
``array<float>``. Additional columns are allowed.
"""
