"""DataFrame -> DataFrame building blocks.

Every operator is lazy and takes the engine key columns as ``keys`` so the
same code serves one subset, many subsets or any other engine identity.
"""
