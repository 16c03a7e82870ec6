import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
