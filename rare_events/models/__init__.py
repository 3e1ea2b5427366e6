"""Class-weighted lasso and random forest training, with many models sharing each pass.

A parameter search needs dozens of fits on overlapping rows. Fitting them one after the other
costs thousands of Spark jobs, so here one job advances all of them: tasks reduce their rows to
sums with NumPy, and Spark shuffles and adds those sums.
"""
