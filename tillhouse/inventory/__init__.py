"""Stock risk, stock value, lost sales and replenishment.

Each product has at most one inventory snapshot per day, so a per-product window over snapshots is
bounded by the number of calendar days, regardless of sales volume.
"""
