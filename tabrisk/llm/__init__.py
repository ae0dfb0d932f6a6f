"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators read only the columns they
explicitly reference, so extra input columns never affect results, regardless of their names.
"""
