"""DataFrame-to-DataFrame transformations, independent of storage paths.

*Readings* are the valid rows of silver: at most one per city and hour. Bronze can be arbitrarily
skewed, since one city may be polled far more often than the rest, so every operator reduces bronze
map-side before shuffling. Readings, in contrast, are bounded (at most 8,784 per city per year), so
they can safely be grouped by city.
"""
