"""SimHash fingerprints: similar texts get fingerprints that differ in few bits.

Every term of a text, weighted by how often it occurs, votes on each of 128
bits with the bits of its own hash. The share of differing bits between two
fingerprints estimates the angle between the texts' term vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from haulwise.llm.shingles import mix, text_slices, word_hashes

BITS = 128
# The votes of each byte value: +1 for a set bit, -1 for a clear one.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def fingerprints(texts: list[str] | pa.Array) -> np.ndarray:
    """One row of 16 bytes per text; a text without words has all bits clear. Terms are words."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, end, data, offsets in text_slices(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())):
        hashes, first = word_hashes(data, offsets)
        text = np.repeat(np.arange(end - row, dtype=np.uint64), np.diff(first))
        # text number in the upper 24 bits and 40 bits of the word's hash: one sort counts all words of all texts
        terms, times = np.unique((text << np.uint64(40)) | (hashes >> np.uint64(24)), return_counts=True)
        text, weight = (terms >> np.uint64(40)).astype(np.int64), 1 + np.log(times)
        term = mix(terms & np.uint64(2**40 - 1))
        voted = np.stack([term, mix(term + np.uint64(1))], axis=1).view(np.uint8)
        for place in range(BITS // 8):
            by_value = np.bincount(text * 256 + voted[:, place], weight, (end - row) * 256).reshape(-1, 256)
            out[row:end, place] = np.packbits(by_value @ _VOTES > 1e-9, axis=1)[:, 0]
    return out


def with_fingerprints(docs: DataFrame, texts: list[str]) -> DataFrame:
    """`docs` with the text columns `texts` replaced by their fingerprints, as 32 hexadecimal digits.

    A null text stays null; an empty one, like any text without words, has all bits clear.
    """
    schema = StructType([StructField(f.name, f.dataType) for f in docs.schema])
    places = [schema.names.index(t) for t in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = batch.slice(at, 500).columns
                for place in places:
                    own = columns[place]
                    prints = [f.tobytes().hex() for f in fingerprints(own)]
                    columns[place] = pc.if_else(own.is_valid(), pa.array(prints, pa.string()), None)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _half(column: str, start: int) -> Column:
    return F.conv(F.substring(column, start, 16), 16, -10).cast("long")


def distance(left: str, right: str) -> Column:
    """The number of bits in which two columns of fingerprints differ."""
    return sum(F.bit_count(_half(left, at).bitwiseXOR(_half(right, at))) for at in (1, 17))


def likeness(left: str, right: str) -> Column:
    """Estimated cosine similarity of the texts: 0 for unrelated texts and 1 for equal ones."""
    return F.greatest(F.cos(distance(left, right) * np.pi / BITS), F.lit(0.0))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of different fingerprints (`fingerprint`, `near`, `distance`) that differ in at most `radius` bits.

    The hexadecimal digits are divided into radius + 2 blocks. Two fingerprints
    that close agree on at least two blocks, so one table for every two blocks,
    keyed by them, meets all pairs. Copies are joined once, not for each row.
    """
    edges = [round(k * BITS / 4 / (radius + 2)) for k in range(radius + 3)]
    blocks = [(a + 1, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [F.concat(F.lit(f"{k}:"), *[F.substring("fingerprint", *block) for block in two])
                for k, two in enumerate(combinations(blocks, 2))]
        return df.select("fingerprint").filter("fingerprint is not null").distinct().select(
            F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    met = tables(queries, "fingerprint").join(tables(known, "near"), "key").filter("fingerprint != near")
    return met.select("fingerprint", "near", distance("fingerprint", "near").alias("distance")).filter(
        F.col("distance") <= radius).distinct()
