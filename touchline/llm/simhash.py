"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-points fuzzy join (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, which has covering radius 1: every point is within one bit of
exactly one anchor. If two fingerprints are within Hamming distance d, the nearest anchor of one is therefore
within 1 + d bits of the other. Each distinct fingerprint is replicated to every anchor within 1 + d bits and
joined to the fingerprints that have it as their nearest anchor. Every matching pair is found exactly once.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.texts import (
    CHUNK_SIZE,
    apply_text_udf,
    text_bytes,
    unique_column_name,
)
from touchline.operators.joins import skew_join
from touchline.session import materialise, get_shuffle_partitions, staging

SHINGLE_WORDS, MAX_DISTANCE = 3, 2

_HASH_SEED = 42
_SPACES_ALIKE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LARGEST_DISTANCE = 3


@dataclass(frozen=True)
class HammingCode:
    """A Hamming code of length 2^`check_bits` - 1, whose codewords are the anchors.

    Fingerprints are XOR-folded to that length, which uses all of their bits and never increases the Hamming
    distance. At distance 2, five check bits give 2^26 anchors and a replication factor of 156. Six give a
    replication factor of 652, but at most 128 fingerprints share a nearest anchor regardless of corpus size.
    """

    check_bits: int = 5

    COVERING_RADIUS = 1

    def __post_init__(self):
        if not 2 <= self.check_bits <= 6:
            raise ValueError("check_bits must be from 2 to 6")

    @classmethod
    def for_size(cls, num_fingerprints: int) -> "HammingCode":
        """Use five check bits, unless the mean fingerprint count per anchor would exceed the maximum with six."""
        return cls(5 if num_fingerprints <= 128 * 2**26 else 6)

    @property
    def length(self) -> int:
        return 2**self.check_bits - 1

    def placed(self, fingerprints_df: DataFrame) -> DataFrame:
        """Add the XOR-folded `point` and its `syndrome`, the one-based bit to flip to reach the nearest anchor."""
        fold_sql = " ^ ".join(
            f"shiftrightunsigned(fingerprint, {shift})"
            for shift in range(0, 64, self.length)
        )
        masks = [
            sum(1 << pos for pos in range(self.length) if (pos + 1) >> bit & 1)
            for bit in range(self.check_bits)
        ]
        syndrome_sql = " + ".join(
            f"bit_count(point & {mask}L) % 2 * {1 << bit}"
            for bit, mask in enumerate(masks)
        )
        folded_df = fingerprints_df.withColumn(
            "point", F.expr(f"({fold_sql}) & {2**self.length - 1}L")
        )
        return folded_df.withColumn("syndrome", F.expr(syndrome_sql))

    def ways_to_anchors(self, spark: SparkSession, radius: int) -> DataFrame:
        """Build a lookup table from `syndrome` to the XOR masks (`flips`) that reach an anchor within `radius` bits."""
        bit_combinations = [
            bits
            for size in range(radius + 1)
            for bits in combinations(range(self.length), size)
        ]
        syndromes = pa.array(
            [reduce(xor, (pos + 1 for pos in bits), 0) for bits in bit_combinations],
            pa.int32(),
        )
        flip_masks = pa.array(
            [sum(1 << pos for pos in bits) for bits in bit_combinations], pa.int64()
        )
        return spark.createDataFrame(
            pa.table({"syndrome": syndromes, "flips": flip_masks})
        )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text` as a bigint.

    The text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than `shingle_words` words is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def simhash(texts: list[bytes]) -> list[int]:
        return [_simhash(text, shingle_words) for text in texts]

    return apply_text_udf(simhash, "bigint", text_bytes())


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    code: HammingCode | None = None,
) -> DataFrame:
    """Return the pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `max_distance`.

    The result does not depend on `code`, which by default is chosen from the number of fingerprints.
    """
    if not 0 <= max_distance <= _LARGEST_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_LARGEST_DISTANCE}")
    code = code or HammingCode.for_size(fingerprints_df.count())
    # Repartition before the join fans out: a scan of such narrow rows would put far too many in each task.
    points_df = code.placed(
        fingerprints_df.select("fingerprint").repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession)
        )
    )

    def replicate_to_anchors(radius: int, alias: str) -> DataFrame:
        # Safe to broadcast: the size depends only on the code and radius (4,992 rows by default, 637,393 at most).
        masks_df = F.broadcast(
            code.ways_to_anchors(fingerprints_df.sparkSession, radius)
        )
        return points_df.join(masks_df, "syndrome").selectExpr(
            "point ^ flips AS anchor", f"fingerprint AS {alias}"
        )

    probe_df = replicate_to_anchors(code.COVERING_RADIUS + max_distance, "a")
    build_df = replicate_to_anchors(code.COVERING_RADIUS, "b")
    # Only the build side is held in memory. The probe side is streamed, and can be split for a skewed anchor.
    candidates_df = probe_df.join(build_df.hint("shuffle_hash"), "anchor")
    return candidates_df.where(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    code: HammingCode | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Null, empty and blank texts share a fingerprint, and therefore a group. Rows with a null ID still connect
    other rows; `component_id` is null only if every ID in the group is null. Fingerprints are deduplicated before
    the search, so a group's cost depends only on its distinct fingerprints. Texts are read once and never shuffled.
    """
    fingerprints_df = materialise(
        docs_df.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    components_df = _assign_component_ids(fingerprints_df, max_distance, code)
    return skew_join(fingerprints_df, components_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    code: HammingCode | None = None,
) -> DataFrame:
    """Keep only the row with the lowest `doc_id` (nulls last) in each group from `find_near_duplicate_groups`.

    Ties on ID are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    row_key = F.concat_ws(":", F.xxhash64("text"), F.col("doc_id").cast("string"))
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key.alias("identity")
    )
    fingerprints_df = docs_df.select(
        sort_key.alias("doc_id"), fingerprint(shingle_words).alias("fingerprint")
    )
    components_df = _assign_component_ids(
        materialise(fingerprints_df), max_distance, code
    )

    # The window is partitioned by the join key, so the texts are shuffled only once.
    key_col = unique_column_name(docs_df, "identity")
    row_number_col = unique_column_name(docs_df, "copy")
    deduplicated_df = (
        docs_df.withColumn(key_col, row_key)
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .where(F.col(row_number_col) == 1)
    )
    canonical_keys_df = components_df.select(
        F.col("component_id.identity").alias(key_col)
    ).distinct()
    return deduplicated_df.join(canonical_keys_df, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def _assign_component_ids(
    fingerprints_df: DataFrame, max_distance: int, code: HammingCode
) -> DataFrame:
    """Return one row per distinct `fingerprint`, with its component's minimum `doc_id` as `component_id`."""
    with staging(fingerprints_df.sparkSession) as stage:
        distinct_df = stage(
            fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        labels_df = connected_components(
            find_near_duplicate_pairs(distinct_df, max_distance, code), stage
        )
        labeled_df = stage(
            distinct_df.join(
                labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        min_ids_df = labeled_df.groupBy("label").agg(F.min("doc_id").alias("least"))
        assignments_df = skew_join(labeled_df, min_ids_df, ["label"]).select(
            "fingerprint", "least"
        )
        components_df = distinct_df.join(assignments_df, "fingerprint", "left")
        return materialise(
            components_df.select(
                "fingerprint", F.coalesce("least", "doc_id").alias("component_id")
            )
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    text = text.lower().translate(_SPACES_ALIKE)
    bit_counts, num_shingles, words, offset = np.zeros(64, np.int64), 0, [], 0
    # Process long texts in chunks, carrying trailing words over so that shingles can span chunk boundaries.
    while offset < len(text):
        end = text.find(b" ", offset + CHUNK_SIZE) + 1 or len(text)
        words += text[offset:end].split()
        offset = end
        is_short = (
            offset == len(text) and not num_shingles and 0 < len(words) < shingle_words
        )
        shingles = (
            [words] if is_short else zip(*(words[i:] for i in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])
