"""Deterministic pseudorandom numbers, generated by hashing a seed and a row's key.

Unlike `rand`, they don't depend on partitioning, so a retried task produces the same values.
"""


def shuffle_key(seed: int, *key_exprs: str) -> str:
    """Return SQL for a 64-bit hash that sorts rows in pseudorandom order."""
    return f"xxhash64({seed}L, {', '.join(key_exprs)})"


def uniform(seed: int, *key_exprs: str) -> str:
    """Return SQL for a uniformly distributed double in (0, 1]."""
    return f"((shiftrightunsigned({shuffle_key(seed, *key_exprs)}, 11) + 1) / {2**53}D)"


def random_normal(seed: int, *key_exprs: str) -> str:
    """Return SQL for a standard normal value, using the Box-Muller transform."""
    radius, angle = (uniform(seed, *key_exprs, salt) for salt in ("1", "2"))
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
