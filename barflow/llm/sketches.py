"""Document fingerprints that stay comparable between very unequal documents.

A sketch keeps every hash of the text's word shingles that lies below a fixed fraction of the hash range, so a longer
text has a larger sketch, sketches of parts can be merged, and containment can be estimated, not only likeness. A text
with few such hashes keeps its smallest ones instead, so that short texts are compared exactly.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SHINGLE_WORDS = 5

# Of all hashes, one in eight is kept, but at least 64 of a text if it has as many.
FRACTION = 1 / 8
MIN_HASHES = 64

HASH_RANGE = 1 << 63
THRESHOLD = int(HASH_RANGE * FRACTION)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hash (0 to 2**63 - 1) of every run of ``words`` words, in lower case; of all words if there are fewer."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def combine(hashes: Column) -> Column:
        run = lambda start: F.xxhash64(*(F.get(hashes, start + i) for i in range(words)))
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda start: F.shiftrightunsigned(run(start), 1))
        )

    return _let(F.transform(found, lambda word: F.xxhash64(word)), combine)


def sketch_of_hashes(hashes: Column) -> Column:
    """The hashes below the threshold, or the smallest ``MIN_HASHES`` if those are more; ascending, without repeats."""
    below = lambda all_: F.array_distinct(F.filter(all_, lambda h: h < THRESHOLD))
    smallest = lambda all_: F.slice(F.sort_array(F.array_distinct(all_)), 1, MIN_HASHES)
    choose = lambda all_, low: F.when(F.size(low) < MIN_HASHES, smallest(all_)).otherwise(F.sort_array(low))
    return _let(hashes, lambda all_: _let(below(all_), lambda low: choose(all_, low)))


def sketch(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The text's fingerprint as a sorted array of hashes. Null, empty and white-space texts have an empty one."""
    return sketch_of_hashes(shingle_hashes(text, words))


def covered(hashes: Column) -> Column:
    """Up to which hash a sketch has every hash of its text."""
    complete = F.when(F.size(hashes) < MIN_HASHES, F.lit(HASH_RANGE - 1))
    return F.coalesce(complete, F.greatest(F.lit(THRESHOLD - 1), F.element_at(hashes, -1)))


def merge(a: Column, b: Column) -> Column:
    """Sketch of two texts together, from their sketches: what both cover of their hashes."""
    limit = F.least(covered(a), covered(b))
    return sketch_of_hashes(_let(limit, lambda most: F.filter(F.array_union(a, b), lambda h: h <= most)))


def _compare(a: Column, b: Column, base) -> Column:
    """Shared hashes as a part of ``base(size of a, size of b, shared)``, over the hashes that both sketches cover."""

    def ratio(pair: Column) -> Column:
        shared, n_a, n_b = F.size(F.array_intersect(pair["a"], pair["b"])), F.size(pair["a"]), F.size(pair["b"])
        return _let(shared, lambda n: F.coalesce(F.try_divide(n.cast("double"), base(n_a, n_b, n)), (n_a == n_b).cast("double")))

    inside = lambda hashes, most: F.filter(hashes, lambda h: h <= most)
    limit = F.least(covered(a), covered(b))
    return _let(_let(limit, lambda most: F.struct(inside(a, most).alias("a"), inside(b, most).alias("b"))), ratio)


def likeness(a: Column, b: Column) -> Column:
    """Estimated part of all shingles of two texts that both have: 0 to 1, and 1 for two texts without words."""
    return _compare(a, b, lambda n_a, n_b, shared: n_a + n_b - shared)


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the first text's shingles that the second has too, however much longer it is."""
    return _compare(a, b, lambda n_a, n_b, shared: n_a)


def as_text(hashes: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
