"""Models trained on trip data.

Each model first aggregates the trips into sums or weighted groups in a single scan, then fits on those. Training
uses every row, but the cost per iteration does not grow with the table.
"""
