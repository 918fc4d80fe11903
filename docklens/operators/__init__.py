"""Generic DataFrame transformations, independent of the bike-share domain and the storage layer.

Each operator either handles key skew or documents what bounds its group sizes.
"""
