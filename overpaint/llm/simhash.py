"""Near-duplicate detection with SimHash (Charikar, 2002), using a pivot distance table for exact radius search.

The coordinates of each distinct fingerprint are its Hamming distances to 64 reference fingerprints, the pivots. By the
triangle inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints. Pairs
whose largest coordinate difference exceeds the radius are pruned, and only the rest are compared bit by bit.

The same table provides the blocking keys. Pivots come in pairs, each differing in two bits unique to that pair, so
flipping a bit changes the coordinate difference of just one pivot pair. With pivot pairs grouped into bands, two
fingerprints within the radius differ in at most that many bands, so they share a cell for at least one band combination.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overpaint.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    to_star_edges,
)
from overpaint.llm.texts import map_texts, combine_hashes, pack_rows, unpack_rows
from overpaint.operators.joins import lookup_join
from overpaint.operators.ranking import first_per_group
from overpaint.runtime import materialize, ship_package

_DUPLICATE_THRESHOLD = 32
_SHINGLE_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class PivotSearchSettings:
    """Settings for the pair search. Only ``radius``, the maximum Hamming distance of a match, affects the results."""

    radius: int = 2
    # Bands that must match within a cell. Higher values give smaller cells but replicate each fingerprint to more cells.
    agreeing_bands: int = 3
    # Larger cells are split into slices of about this size, and each pair of slices is compared in its own tile.
    slice_size: int = 1024
    seed: int = 42

    def coordinates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the pivot distance table, one row per fingerprint. Columns ``i`` and ``i + 32`` form a pivot pair."""
        base_pivots = np.random.default_rng(self.seed).integers(
            2**64, size=_DUPLICATE_THRESHOLD, dtype=np.uint64
        )
        pivots = np.concatenate(
            [
                base_pivots,
                base_pivots
                ^ (3 << 2 * np.arange(_DUPLICATE_THRESHOLD, dtype=np.uint64)),
            ]
        )
        return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
            np.int8
        )

    def cells(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the cell ID of every row of the distance table, for each band combination."""
        num_bands = self.radius + self.agreeing_bands
        differences = (
            coordinates[:, :_DUPLICATE_THRESHOLD]
            - coordinates[:, _DUPLICATE_THRESHOLD:]
        ).astype(np.int64) // 2 + 1
        codes = [
            (digits := differences[:, band::num_bands])
            @ 3 ** np.arange(digits.shape[1])
            for band in range(num_bands)
        ]
        cells = []
        for combination_id, band_codes in enumerate(
            combinations(codes, self.agreeing_bands)
        ):
            cells.append(np.full(len(coordinates), combination_id))
            for code in band_codes:
                cells[-1] = combine_hashes(cells[-1], code)
        return np.array(cells).view(np.int64)


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text
    with fewer than ``shingle_size`` words is a single shingle. A null text or one without words has fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_size, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        byte_counts = np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(),
            minlength=2048,
        )
        bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
            "little",
            signed=True,
        )

    return map_texts(
        lambda texts: list(map(compute_fingerprint, texts)), "bigint", text
    )


def find_near_duplicate_groups(
    df: DataFrame,
    shingle_size: int = 3,
    settings: PivotSearchSettings = PivotSearchSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, identifying each connected component by its smallest key.

    Identical fingerprints are searched only once, so duplicate groups can be of any size. Null and empty texts are
    duplicates of each other. Repeated rows are all returned. The component ID is null only if all keys in the group
    are null. Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    fingerprint = simhash(text, shingle_size).alias("fingerprint")
    return _with_component_ids(
        df.select(F.col(key).alias("doc_id"), fingerprint), settings
    ).drop("root")


def drop_near_duplicates(
    df: DataFrame,
    shingle_size: int = 3,
    settings: PivotSearchSettings = PivotSearchSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row per group from :func:`find_near_duplicate_groups`, choosing one with the smallest key.

    Rows with the same key, including null, are distinguished by a hash of their text.
    """
    # Nulls compare equal inside a struct, which makes the join key null-safe.
    row_id = F.struct(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    fingerprint = simhash(text, shingle_size).alias("fingerprint")
    groups_df = _with_component_ids(
        df.select(F.col(key).alias("doc_id"), row_id.alias("id"), fingerprint), settings
    )
    canonical_df = first_per_group(
        groups_df.filter("doc_id <=> component_id").select("root", "id"),
        ["root"],
        ["id"],
    )
    # Matching the stored key type exactly avoids a cast in the join, so the join and the window share a shuffle.
    matched_df = pack_rows(df, id=row_id.cast(canonical_df.schema["id"].dataType)).join(
        canonical_df, "id", "left_semi"
    )
    return unpack_rows(first_per_group(matched_df, ["id"], ["id"]))


def _with_component_ids(df: DataFrame, settings: PivotSearchSettings) -> DataFrame:
    """Add ``component_id`` and ``root``, the component's smallest fingerprint, to ``doc_id, fingerprint`` rows."""
    fingerprints_df = materialize(df)
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = find_connected_components(
        find_near_duplicate_edges(distinct_df, settings)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = distinct_df.join(roots_df, "fingerprint", "left")
    components_df = materialize(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    labeled_df = lookup_join(
        components_df,
        components_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return lookup_join(fingerprints_df, labeled_df.drop("first_id"), ["fingerprint"])


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, settings: PivotSearchSettings = PivotSearchSettings()
) -> DataFrame:
    """Return ``node, root`` edges connecting all pairs within the radius, given distinct ``fingerprint`` values.

    Each task reduces its pairs to star graphs, so the output grows with the number of fingerprints rather than pairs.
    """
    ship_package(fingerprints_df.sparkSession)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell_ids in settings.cells(
                settings.coordinates(batch["fingerprint"].to_numpy())
            ):
                yield batch.append_column("cell", pa.array(cell_ids))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, fingerprints in _iter_complete_tiles(batches):
            yield to_star_edges(
                *fingerprints[find_pairs_within_radius(fingerprints, tiles, settings)]
            )

    cells_df = fingerprints_df.select("fingerprint").mapInArrow(
        assign_cells, "fingerprint bigint, cell bigint"
    )
    slice_counts_df = cells_df.groupBy("cell").agg(
        F.ceil(F.count("*") / settings.slice_size).alias("slices")
    )
    oversized_df = materialize(slice_counts_df.filter("slices > 1"))
    tiled_df = (
        lookup_join(cells_df, oversized_df, ["cell"])
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) as own",
            "explode(sequence(0L, slices - 1)) as other",
        )
        .selectExpr(
            "xxhash64(cell, least(own, other), greatest(own, other)) as tile",
            "fingerprint",
        )
    )
    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_tiles, EDGE_SCHEMA)
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, tiles: np.ndarray, settings: PivotSearchSettings
) -> np.ndarray:
    """Return a ``(2, n)`` array of the indices of fingerprint pairs that share a tile and are within the radius."""
    distances = settings.coordinates(fingerprints)
    order = np.lexsort((distances[:, 0], tiles))
    distances = distances[order]
    tiles = tiles[order]
    bits = fingerprints[order].view(np.uint64)
    pairs = [np.zeros((2, 0), int)]
    active = np.arange(len(order))
    # Each tile is sorted by the first coordinate, so stop scanning a row once that difference exceeds the radius.
    for offset in range(1, len(order)):
        active = active[active + offset < len(order)]
        active = active[
            (tiles[active + offset] == tiles[active])
            & (distances[active + offset, 0] - distances[active, 0] <= settings.radius)
        ]
        if not len(active):
            break
        left = active
        for columns in (slice(1, 2), slice(2, 4), slice(4, None)):
            left = left[
                np.abs(
                    distances[left, columns] - distances[left + offset, columns]
                ).max(axis=1)
                <= settings.radius
            ]
        left = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= settings.radius
        ]
        pairs.append(np.stack([left, left + offset]))
    return order[np.hstack(pairs)]


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile into arrays of tile IDs and fingerprints, never splitting a tile across arrays."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete
    yield buffer
